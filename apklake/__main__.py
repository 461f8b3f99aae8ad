from apklake.cli import main

main()
