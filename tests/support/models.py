"""Naive reference implementations of logic that SQL cannot express. They run in memory without Spark."""

import hashlib
import io
import re
import ssl
import subprocess
import zipfile
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pyarrow as pa

from apklake.plans.definitions import prepend_shared_ctes
from tests.support.build import make_arrow_table, make_decoded_file_rows
from tests.support.results import query_rows, run_sql, table
from tests.support.signers import MANIFEST_NAME, digest, run_openssl

SIGNATURE_BLOCK_PATTERN = r"META-INF/[^/]*\.(RSA|DSA|EC)"
_DIGEST_ALGORITHMS = {"SHA-256-Digest": "sha256", "SHA1-Digest": "sha1"}


def members(content: bytes) -> list[tuple[int, str, bytes]] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        entries = [
            (index, entry.filename, archive.read(entry))
            for index, entry in enumerate(archive.infolist(), 1)
        ]
    except (zipfile.BadZipFile, zlib.error):
        return None
    return [entry for entry in entries if not entry[1].endswith("/")]


def expected_ingested_rows(data_dir: str, skip_existing: bool) -> pa.Table:
    """Return the corpus rows expected from ingesting the tree archives."""
    rows = []
    for archive in table(data_dir, "tree_archives"):
        files = {
            f"/{name}": body
            for _, name, body in members(archive["content"]) or []
            if ".." not in name.split("/")
        }
        rows += make_decoded_file_rows(archive["file_path"].removesuffix(".zip"), files)
    sql = (
        "FROM ingested ANTI JOIN corpus_files USING (app_id, apk_sha256)"
        if skip_existing
        else "FROM ingested"
    )
    return run_sql(
        data_dir,
        prepend_shared_ctes(sql),
        decoded_files=make_arrow_table("decoded_files", rows),
    )


def reference_digest_audit(content: bytes) -> tuple:
    if (entries := members(content)) is None:
        return "unreadable", None, None, None, None, False
    files = {name: body for _, name, body in entries}
    declared_digests = defaultdict(list)
    for section in _parse_manifest_sections(files.get(MANIFEST_NAME, b"")):
        for header in _DIGEST_ALGORITHMS.keys() & section.keys():
            declared_digests[section["Name"]].append(
                (_DIGEST_ALGORITHMS[header], section[header])
            )
    match_counts = Counter(
        (
            all(
                digest(body, algorithm) == value
                for algorithm, value in declared_digests[name]
            )
            if name in declared_digests
            else None
        )
        for _, name, body in entries
        if not re.fullmatch(r"META-INF/(MANIFEST\.MF|[^/]*\.(SF|RSA|DSA|EC))", name)
    )
    error_counts = (
        match_counts[False],
        match_counts[None],
        len(declared_digests.keys() - files.keys()),
    )
    is_signed = MANIFEST_NAME in files
    return (
        "checked" if is_signed else "unsigned",
        match_counts[True],
        *error_counts,
        is_signed and not any(error_counts),
    )


def reference_signature_verdict(content: bytes, tmp_dir: Path) -> str:
    if (entries := members(content)) is None:
        return "unreadable"
    files = {name: body for _, name, body in entries}
    signatures = [
        (files[name], files.get(name.rpartition(".")[0] + ".SF"))
        for name in files
        if re.fullmatch(SIGNATURE_BLOCK_PATTERN, name)
    ]
    if MANIFEST_NAME not in files or not signatures:
        return "unsigned"
    if not all(
        signature_file is not None and _openssl_verifies(block, signature_file, tmp_dir)
        for block, signature_file in signatures
    ):
        return "bad_signature"
    expected_digests = {
        (f"{header}-Manifest", digest(files[MANIFEST_NAME], algorithm))
        for header, algorithm in _DIGEST_ALGORITHMS.items()
    }
    if not all(
        expected_digests & _parse_manifest_sections(signature_file)[0].items()
        for _, signature_file in signatures
    ):
        return "manifest_changed"
    return "verified" if reference_digest_audit(content)[-1] else "content_changed"


@cache
def certificates(block: bytes | None) -> dict[str, str]:
    """Extract PEM certificates from a signature block with OpenSSL, keyed by SHA-256 fingerprint."""
    try:
        output = run_openssl(
            "pkcs7", "-inform", "DER", "-print_certs", given=block or b""
        ).decode()
    except subprocess.CalledProcessError:
        return {}
    pem_certs = re.findall(
        r"-----BEGIN CERTIFICATE-----.*?-----END CERTIFICATE-----", output, re.DOTALL
    )
    return {
        hashlib.sha256(ssl.PEM_cert_to_DER_cert(pem)).hexdigest(): pem
        for pem in pem_certs
    }


def release_fingerprints(data_dir: str) -> dict[tuple[str, int, str], set[str]]:
    fingerprints_by_release = defaultdict(set)
    blocks_sql = f"""
        SELECT app_id, version_code, apk_sha256, content_blob
        FROM corpus_files WHERE regexp_full_match(relative_path, '/original/{SIGNATURE_BLOCK_PATTERN}')"""
    for *release, block in query_rows(data_dir, blocks_sql):
        fingerprints_by_release[tuple(release)].update(certificates(block))
    return {
        release: fingerprints
        for release, fingerprints in fingerprints_by_release.items()
        if fingerprints
    }


def components(nodes, groups) -> dict:
    """Map each node to the smallest node in its connected component. Nodes in the same group are connected."""
    component_by_node = {node: {node} for node in nodes}
    for group in groups:
        merged = set().union(*(component_by_node[node] for node in group))
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def page_rank(edges: set[tuple]) -> dict:
    nodes = {node for edge in edges for node in edge}
    out_degree, scores = Counter(src for src, _ in edges), dict.fromkeys(
        nodes, 1 / len(nodes)
    )
    for _ in range(200):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for src, dst in edges:
            next_scores[dst] += 0.85 * scores[src] / out_degree[src]
        scores = next_scores
    return scores


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def neighbour_recall(
    token_sets: dict[str, set], rows: list[tuple], k: int = 5
) -> float:
    """Validate ``(item, rank, neighbour, similarity)`` rows and return recall@k with a similarity tolerance of 0.05."""
    neighbours_by_item = defaultdict(list)
    for item, rank, neighbour, similarity in sorted(rows):
        assert neighbour != item and rank == len(neighbours_by_item[item]) + 1 <= k
        assert 0 < similarity == jaccard(token_sets[item], token_sets[neighbour])
        neighbours_by_item[item].append((-similarity, neighbour))
    hits = total = 0
    for item, tokens in token_sets.items():
        assert neighbours_by_item[item] == sorted(set(neighbours_by_item[item]))
        exact_top_k = sorted(
            -jaccard(tokens, token_sets[other])
            for other in token_sets
            if other != item and tokens & token_sets[other]
        )[:k]
        total += len(exact_top_k)
        hits += sum(
            actual <= exact + 0.05
            for (actual, _), exact in zip(neighbours_by_item[item], exact_top_k)
        )
    return hits / total


def _parse_manifest_sections(content: bytes) -> list[dict[str, str]]:
    text = re.sub(rb"\r?\n ", b"", content).decode()
    return [
        dict(line.split(": ", 1) for line in section.splitlines())
        for section in re.split(r"\r?\n\r?\n", text)
    ]


def _openssl_verifies(block: bytes, signature_file: bytes, tmp_dir: Path) -> bool:
    (tmp_dir / "signed").write_bytes(signature_file)
    try:
        run_openssl(
            "cms",
            "-verify",
            "-noverify",
            "-binary",
            "-inform",
            "DER",
            "-content",
            tmp_dir / "signed",
            given=block,
        )
    except subprocess.CalledProcessError:
        return False
    return True
