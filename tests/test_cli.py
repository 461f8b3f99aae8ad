"""End-to-end CLI tests, from input directories to the JSON result envelope."""

import json
from pathlib import Path

import pytest

from apklake.cli import main
from tests.support.build import sha256, make_smali_class, make_decoded_tree, make_zip
from tests.support.results import read_json_lines

pytestmark = pytest.mark.usefixtures("spark")


def write_tree(root: Path, files: dict) -> str:
    for relative_path, text in files.items():
        path = Path(f"{root}{relative_path}")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    return str(root)


def test_ingest_convert_and_analyse(tmp_path, capsys):
    store_path = str(tmp_path / "store")
    apk_bytes = make_zip({"classes.dex": b"dex"})
    (tmp_path / "buffer").mkdir()
    (tmp_path / "buffer/two.apk").write_bytes(apk_bytes)
    (tmp_path / "trackers.json").write_text(
        '[{"name": "Ads", "class_signatures": ["com.ads"], "source": "ours"}]'
    )
    first_tree = write_tree(
        tmp_path / "hash",
        make_decoded_tree("com.one", 1, files=make_smali_class("com.ads.A")),
    )
    second_tree = write_tree(
        tmp_path / sha256(apk_bytes),
        make_decoded_tree("com.two", 2, files=make_smali_class("com.ads.B")),
    )

    main(["ingest", store_path, first_tree, "--shard-digits", "2"])
    main(
        [
            "convert",
            store_path,
            str(tmp_path / "buffer"),
            str(tmp_path / "archive"),
            second_tree,
        ]
    )
    assert (
        tmp_path / f"archive/com.two-2-{sha256(apk_bytes)[:12]}.apk"
    ).read_bytes() == apk_bytes

    main(
        [
            "compact",
            store_path,
            str(tmp_path / "compact"),
            "--partition-by",
            "extension",
        ]
    )
    assert any(tmp_path.glob("store/batch=0/content_mode=text/app_shard=h??"))
    assert any(tmp_path.glob("compact/batch=0/extension=smali/app_shard=h?"))
    with pytest.raises(FileExistsError):
        main(["compact", store_path, store_path])

    capsys.readouterr()
    scan_args = [
        "analyse",
        str(tmp_path / "compact"),
        "task_tracker_classname_scan",
        '{"tracker_list_name": "ours"}',
    ]
    main([*scan_args, "--trackers", str(tmp_path / "trackers.json")])
    envelope = json.loads(capsys.readouterr().out)
    assert [
        (record["app_id"], record["trackers"]) for record in envelope["records"]
    ] == [
        ("com.one", ["Ads"]),
        ("com.two", ["Ads"]),
    ]
    main(
        [
            *scan_args,
            "--trackers",
            str(tmp_path / "trackers.json"),
            "--out",
            str(tmp_path / "envelope"),
        ]
    )
    assert read_json_lines(tmp_path / "envelope") == [envelope]
    with pytest.raises(ValueError, match="needs the tracker lists"):
        main(scan_args)


def test_search_without_terms_writes_empty_envelope(tmp_path):
    main(
        [
            "analyse",
            str(tmp_path),
            "task_text_search",
            "--out",
            str(tmp_path / "envelope"),
        ]
    )
    assert read_json_lines(tmp_path / "envelope") == [
        {"total": 0, "output_limit": 0, "records": None}
    ]


def test_list_and_run_plan(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert "validate_requests" in capsys.readouterr().out
    main(["run", "validate_requests", awkward_dir, "--out", str(tmp_path)])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "accepted",
        "quarantine",
        "result",
    ]
