"""Test studies that cannot be fully expressed in SQL against brute-force implementations."""

import itertools
import math
from collections import Counter, defaultdict

import pytest

from apklake.plans import studies as plans
from apklake.studies.privacy import FindingsTable
from tests.support import models
from tests.support.build import (
    make_invoke_instruction,
    constant,
    make_release_rows,
    make_smali_class,
    make_tracker_rows,
    write_tables,
)
from tests.support.results import assert_same_rows, query_rows


def group_by_key(pairs) -> dict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def test_signer_changes(spark, data_dir):
    fingerprints_by_release = models.release_fingerprints(data_dir)
    expected = [
        (
            *current,
            previous[2],
            sorted(fingerprints_by_release[current]),
            sorted(fingerprints_by_release[previous]),
        )
        for previous, current in itertools.pairwise(sorted(fingerprints_by_release))
        if previous[0] == current[0]
        and fingerprints_by_release[previous] != fingerprints_by_release[current]
    ]
    assert expected
    assert_same_rows(plans.signer_changes(spark, data_dir), expected)


def test_app_families(spark, data_dir):
    apps = [app for (app,) in query_rows(data_dir, "SELECT app_id FROM latest")]
    links = query_rows(
        data_dir,
        "SELECT listing.developer, app_id FROM store_records JOIN latest USING (app_id) WHERE listing.developer <> ''",
    )
    links += [
        (fingerprint, app)
        for (app, *_), fingerprints in models.release_fingerprints(data_dir).items()
        for fingerprint in fingerprints
    ]
    family_by_app = models.components(apps, group_by_key(links).values())
    family_sizes = Counter(family_by_app.values())
    assert_same_rows(
        plans.app_families(spark, data_dir),
        [(app, family, family_sizes[family]) for app, family in family_by_app.items()],
    )


def test_repackaged_apps(spark, data_dir):
    hashes_by_app = group_by_key(
        query_rows(
            data_dir,
            "SELECT app_id, file_sha256 FROM smali JOIN latest USING (app_id, apk_sha256)",
        )
    )
    fingerprints_by_release = models.release_fingerprints(data_dir)
    signers = {
        release[0]: fingerprints_by_release.get(release)
        for release in query_rows(data_dir, "FROM latest")
    }
    expected = [
        (
            a,
            b,
            len(hashes_by_app[a] & hashes_by_app[b]),
            similarity,
            signers[a] and signers[b] and bool(signers[a] & signers[b]),
        )
        for a, b in itertools.combinations(sorted(hashes_by_app), 2)
        if (similarity := models.jaccard(hashes_by_app[a], hashes_by_app[b])) >= 0.7
    ]
    assert expected
    assert_same_rows(plans.repackaged_apps(spark, data_dir), expected)


def test_library_rank(spark, data_dir):
    links = query_rows(
        data_dir, "SELECT DISTINCT src, dst FROM class_links WHERE src IS NOT NULL"
    )
    package_root_pairs = {
        tuple(".".join(name.split(".")[:-1][:2]) for name in link) for link in links
    }
    edges = {
        (src, dst) for src, dst in package_root_pairs if src and dst and src != dst
    }
    ranked_rows = plans.library_rank(spark, data_dir).collect()
    assert {row.package_root: row.score for row in ranked_rows} == pytest.approx(
        models.page_rank(edges), rel=1e-3
    )
    out_degree, in_degree = map(Counter, zip(*edges))
    assert all(
        row[1:3] == (in_degree[row.package_root], out_degree[row.package_root])
        for row in ranked_rows
    )


def test_approx_distinct_files_within_five_percent(spark, data_dir):
    monthly_rows = query_rows(
        data_dir,
        """SELECT date_trunc('month', first_seen AT TIME ZONE 'UTC')::DATE,
                  count(DISTINCT apk_sha256), list(file_sha256)
           FROM corpus_files JOIN sightings USING (apk_sha256) GROUP BY 1 ORDER BY 1""",
    )
    estimates = sorted(plans.approx_distinct_files(spark, data_dir).collect())
    cumulative_hashes = set()
    for (month, release_count, hashes), estimate in zip(
        monthly_rows, estimates, strict=True
    ):
        cumulative_hashes.update(hashes)
        assert estimate[:2] == (month, release_count)
        assert estimate[2:] == pytest.approx(
            (len(set(hashes)), len(cumulative_hashes)), rel=0.05, abs=2
        )


def test_approx_size_quantiles_within_half_percent_rank_error(spark, data_dir):
    exact_sizes = query_rows(
        data_dir,
        "SELECT extension, list(size ORDER BY size) FROM sized_files GROUP BY 1 ORDER BY 1",
    )
    estimates = sorted(plans.approx_file_size_quantiles(spark, data_dir).collect())
    for (extension, sizes), row in zip(exact_sizes, estimates, strict=True):
        assert (row.extension, row.files, row.max_bytes) == (
            extension,
            len(sizes),
            sizes[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = math.floor((quantile - 0.005) * len(sizes))
            max_rank = math.ceil((quantile + 0.005) * len(sizes))
            assert estimate in sizes[max(min_rank - 1, 0) : max_rank]


def test_renamed_library_matches_original_build(spark, tmp_path):
    def make_library_files(
        package: str, class_names: str, method: str, version: str
    ) -> dict:
        qualified_names = [
            f"{package}.{name}".lstrip(".") for name in class_names.split()
        ]
        bodies = [
            [constant(version)],
            [constant("id"), "nop"],
            [make_invoke_instruction("java.io.File", "exists")],
            ["return-void"],
        ]
        files = (
            make_smali_class(
                name, *body, make_invoke_instruction(qualified_names[0], method)
            )
            for name, body in zip(qualified_names, bodies)
        )
        return {path: text for file in files for path, text in file.items()}

    files_by_app = {
        "com.old": make_library_files(
            "com.ads.sdk", "Ads Id Disk Idle", "start", "1.0"
        ),
        "com.new": make_library_files(
            "com.ads.sdk", "Ads Id Disk Idle", "start", "2.0"
        ),
        "com.renamed": make_library_files("a.b", "d c b a", "x", "2.0"),
        "com.shrunk": make_library_files("q", "a b c", "y", "1.0"),
        "com.partly": make_library_files("com.vendor.a", "d c b a", "x", "2.0"),
        "com.two": make_library_files("com.vendor.ab", "d c b a", "x", "2.0"),
        "com.flat": make_library_files("", "d c b a", "x", "1.0"),
        "com.readable": make_smali_class(
            "com.readable.ui.Screen", constant("a screen")
        ),
        "com.unrelated": make_smali_class("a.b.a", constant("own code")),
    }
    data_dir = write_tables(
        tmp_path,
        corpus_files=[
            row
            for app, files in files_by_app.items()
            for row in make_release_rows(app, 1, files) * 2
        ],
        trackers=make_tracker_rows(("Ads", [], ["com.ads."])),
    )
    builds_sql = "SELECT app_id, sha256(string_agg(DISTINCT file_sha256, ',' ORDER BY file_sha256)) FROM smali GROUP BY 1"
    build_by_app = dict(query_rows(data_dir, builds_sql))
    assert_same_rows(
        plans.renamed_library_matching(spark, data_dir).select(
            "app_id", "library", "build", "tracker", "similarity"
        ),
        [
            ("com.renamed", "com.ads.sdk", build_by_app["com.new"], "Ads", 1.0),
            ("com.shrunk", "com.ads.sdk", build_by_app["com.old"], "Ads", 0.75),
            ("com.partly", "com.ads.sdk", build_by_app["com.new"], "Ads", 1.0),
            ("com.two", "com.ads.sdk", build_by_app["com.new"], "Ads", 1.0),
            ("com.flat", "com.ads.sdk", build_by_app["com.old"], "Ads", 1.0),
            ("com.unrelated", None, None, None, None),
        ],
    )
