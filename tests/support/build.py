"""Factory functions for input table rows. All apps, hosts and hashes are synthetic."""

import hashlib
import io
import json
import warnings
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from apklake.sources.tables import TABLE_SCHEMAS


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(as_bytes(content)).hexdigest()


def as_bytes(content: bytes | str) -> bytes:
    return content.encode() if isinstance(content, str) else content


def at(**offset: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(**offset)


def manifest(app_id: str, *permissions: str, body: str = "") -> str:
    permission_tags = "".join(
        f'<uses-permission android:name="{name}"/>\n' for name in permissions
    )
    return f'<manifest xmlns:android="urn:android" package="{app_id}">\n{permission_tags}{body}</manifest>\n'


def make_version_file(version_code: object, name: str = "1.0") -> str:
    return f"!!decoder.Notes\nversion: 2.0\nversionInfo:\n  versionCode: {version_code}\n  versionName: {name}\n"


def make_smali_class(
    name: str, *instructions: str, parent: str | None = "java.lang.Object"
) -> dict[str, str]:
    """Return ``{path: source}`` for a smali class with a single method."""
    header = [f".class public L{name};", *([f".super L{parent};"] if parent else [])]
    lines = [f".{line[1:].replace('.', '/')}" for line in header]
    lines += [
        "",
        ".method public run()V",
        *(f"    {line}" for line in instructions),
        ".end method",
        "",
    ]
    return {f"/smali/{name.replace('.', '/')}.smali": "\n".join(lines)}


def constant(text: str) -> str:
    return f'const-string v0, "{text}"'


def make_invoke_instruction(class_name: str, method: str = "run") -> str:
    return f"invoke-virtual {{v0}}, L{class_name.replace('.', '/')};->{method}()V"


def make_release_rows(
    app_id: str,
    version_code: int,
    files: dict,
    name: str | None = "1.0",
    sha: str | None = None,
) -> list[dict]:
    """Build one corpus row per file. Bytes content produces a blob row; a string or None produces a text row."""
    return [
        {
            "app_id": app_id,
            "version_code": version_code,
            "version_name": name,
            "apk_sha256": sha or sha256(f"{app_id} {version_code}"),
            "relative_path": path,
            "filename": path.rpartition("/")[2],
            "extension": path.rpartition("/")[2].rpartition(".")[2],
            "content_text": None if isinstance(content, bytes) else content,
            "content_blob": content if isinstance(content, bytes) else None,
            "content_mode": "blob" if isinstance(content, bytes) else "text",
            "file_sha256": sha256(content or ""),
        }
        for path, content in files.items()
    ]


def make_decoded_tree(
    app_id: str, version_code: object, *permissions: str, files: dict | None = None
) -> dict:
    """Return the files of a valid decoded APK tree, keyed by relative path."""
    return {
        "/AndroidManifest.xml": manifest(app_id, *permissions),
        "/apktool.yml": make_version_file(version_code),
        **(files or {}),
    }


def make_decoded_file_rows(root: str, files: dict) -> list[dict]:
    return [
        {"file_path": root + path, "tree_root": root, "content": as_bytes(content)}
        for path, content in files.items()
    ]


def make_zip(
    members: dict | list[tuple], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members.items() if isinstance(members, dict) else members:
            archive.writestr(
                zipfile.ZipInfo(name.removeprefix("/")), content, compression
            )
    return buffer.getvalue()


def make_archive_row(path: str, content: bytes, minute: int = 0) -> dict:
    return {"file_path": path, "landed_at": at(minutes=minute), "content": content}


def make_tracker_rows(
    *entries: tuple, source: str = "main", first_position: int = 0
) -> list[dict]:
    """Build tracker rows from ``(name, domain rules, class rules)`` tuples."""
    return [
        {
            "list_pos": position,
            "name": name,
            "domain_names": domains,
            "class_signatures": classes,
            "source": source,
        }
        for position, (name, domains, classes) in enumerate(entries, first_position)
    ]


def make_request_row(
    task_id: str,
    action: str | None,
    arguments: dict | str | None,
    **extra_columns: object,
) -> dict:
    arguments_json = json.dumps(arguments) if isinstance(arguments, dict) else arguments
    return {
        "task_id": task_id,
        "action_name": action,
        "arguments_json": arguments_json,
        **extra_columns,
    }


def make_analysis_request_row(
    task_id: str, task_name: str, **arguments: object
) -> dict:
    return make_request_row(
        task_id, "analyse_apks", {"task_name": task_name, "task_arguments": arguments}
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def make_dataframe(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
