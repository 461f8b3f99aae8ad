"""JAR signing of packages: member digests, signer certificates and signature chain verification."""
