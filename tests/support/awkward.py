"""A small test dataset in which nearly every row is an edge case.

All data is synthetic. Truncated, tampered and malformed contents are intentional.
"""

import zipfile
from pathlib import Path

from tests.support import build
from tests.support.build import (
    make_analysis_request_row,
    at,
    make_invoke_instruction,
    constant,
    make_archive_row,
    manifest,
    make_release_rows,
    make_request_row,
    sha256,
    make_smali_class,
    make_decoded_tree,
    make_zip,
)
from tests.support.signers import MANIFEST_NAME, Signer, make_jar_manifest

CAMERA, INTERNET, SMS = (
    f"android.permission.{name}" for name in ("CAMERA", "INTERNET", "SEND_SMS")
)
MANIFEST_PATH = "/AndroidManifest.xml"
SIGNATURE_BLOCK_PATH = "/original/META-INF/CERT.RSA"

DEVICE_ID_CALL = make_invoke_instruction(
    "android.telephony.TelephonyManager", "getDeviceId"
)
LOCATION_CALL = make_invoke_instruction(
    "android.location.LocationManager", "getLastKnownLocation"
)
AD_LIBRARY_FILES = {
    **make_smali_class(
        "com.adzuvo.sdk.Ads",
        constant("https://ads.adzuvo.example/v1"),
        DEVICE_ID_CALL,
        make_invoke_instruction("com.adzuvo.sdk.Net"),
    ),
    **make_smali_class(
        "com.adzuvo.sdk.Net",
        constant("http://cdn.adzuvo.example/pixel"),
        make_invoke_instruction("org.util.Base"),
    ),
    **make_smali_class("com.adzuvo.sdk.video.Unused", parent="org.util.Base"),
}
UTILITY_FILES = make_smali_class(
    "org.util.Base",
    constant("http://shared.example/a"),
    make_invoke_instruction("com.adzuvo.sdk.Net"),
)
EDGE_CASE_URLS = [
    "https://a.example.com/v1?q=1.",
    "http://a.example.com/ http://b.example.com/",
    "https://a.example.com",
    "https://a.example.com:8443/x",
    "https://user@a.example.com/x",
    "https://A.example.com/x",
    "http://localhost/x",
    "http://192.0.2.10/x",
    "http://192.0.2.1/x",
    "http://-a.example/x",
    "https://",
    "HTTPS://ADS.ADZUVO.EXAMPLE/ http",
    "http://px12.beacon.example/\u2028http://second.example/",
    "http://two.example/",
    "http://upper.example/",
]
EDGE_CASE_PERMISSION_LINES = (
    '<permission android:name="com.x.OWN"/>\n'
    '<uses-permission android:name="com.x-y.P"/>\n'
    f'<uses-permission-sdk-23 android:name="{SMS}"/>\n'
    f'<!-- <uses-permission android:name="{CAMERA}"/> -->\n'
    '<service android:name="a.B" android:permission="a.P"/>\n'
    '<activity\n android:name=".Main"/>\n'
)


def write(data_dir: Path) -> str:
    first_signer = Signer(data_dir / "first")
    second_signer = Signer(data_dir / "second", subject='/CN=Zé, "the" Signer/CN=Other')
    packages = _packages(first_signer, second_signer)
    return build.write_tables(
        data_dir,
        corpus_files=_corpus(
            first_signer.block(b"x"),
            second_signer.block(b"x"),
            sha256(packages["known"]),
        ),
        package_files=[
            make_archive_row(f"/srv/buffer/{name}.apk", packages[name], minute=-index)
            for index, name in enumerate(packages)
        ],
        decoded_files=_decoded(
            {name: sha256(content) for name, content in packages.items()}
        ),
        tree_archives=_make_archive_rows(),
        download_records=_make_download_rows(),
        store_records=_make_snapshot_rows(),
        service_tasks=_make_request_rows(),
        trackers=_make_tracker_rows(),
        permission_levels=[
            {"permission": name, "protection_level": level}
            for name, level in {
                CAMERA: "dangerous",
                SMS: "dangerous",
                INTERNET: "normal",
                "no.LEVEL": None,
            }.items()
        ],
    )


def _corpus(first_block: bytes, second_block: bytes, known_sha: str) -> list[dict]:
    main_class = make_smali_class(
        "com.acme.app.Main",
        *map(constant, EDGE_CASE_URLS),
        DEVICE_ID_CALL,
        DEVICE_ID_CALL,
        make_invoke_instruction("com.adzuvo.sdk.Ads"),
    )
    base_files = {
        MANIFEST_PATH: manifest(
            "com.acme.app",
            CAMERA,
            INTERNET,
            CAMERA,
            "no.LEVEL",
            body=EDGE_CASE_PERMISSION_LINES,
        ),
        SIGNATURE_BLOCK_PATH: first_block,
        **main_class,
        **AD_LIBRARY_FILES,
        **UTILITY_FILES,
        **make_smali_class("com.acme.app.A", parent="com.acme.app.B"),
        **make_smali_class("com.acme.app.B", parent="com.acme.app.A"),
        **make_smali_class("com.acme.app.IntoCycle", parent="com.acme.app.A"),
        **make_smali_class("com.acme.app.Root", LOCATION_CALL, parent=None),
        **make_smali_class(
            "com.acme.app.Leaf",
            'field "x" = "const-string" "y"',
            parent="com.acme.app.Root",
        ),
        **make_smali_class("com.two.Push", DEVICE_ID_CALL),
        **make_smali_class("io.beacon.v12.replay.Tap"),
        "/smali_classes2/com/acme/app/Leaf.smali": ".super Lother/Parent;",
        "/Top.smali": f"{LOCATION_CALL}\n{DEVICE_ID_CALL}\n{constant('http://top.example/')}",
        "/smali/z/B.SMALI": f"{DEVICE_ID_CALL.upper()}\n.method x\n.end method\n{LOCATION_CALL}",
        "/smali/android/net/Uri.smali": DEVICE_ID_CALL,
        "/smali/org/util/Null.smali": None,
        "/assets/pólicy 100%.XML": "Privacy\nhttps://\nCONSENT",
        "/assets/empty.txt": "",
        "/assets/page.Html": "<p>Privacy",
        "/lib/x.so": b"\x7fELF",
    }
    modified_main_class = make_smali_class(
        "com.acme.app.Main",
        constant("http://192.0.2.10/x"),
        DEVICE_ID_CALL,
        "nop",
        "nop",
    )
    stripped_files = {
        MANIFEST_PATH: manifest("com.acme.app"),
        SIGNATURE_BLOCK_PATH: first_block[:50],
        **modified_main_class,
    }
    resigned_files = {
        **base_files,
        SIGNATURE_BLOCK_PATH: second_block,
        "/smali/org/util/Null.smali": "now\n\ntext",
    }
    rows = [
        *make_release_rows("com.acme.app", 1, base_files) * 2,
        *make_release_rows("com.acme.app", 2, stripped_files, name=None),
        *make_release_rows("com.acme.app", 3, {"/res/only.png": b"png"}, "3-beta"),
        *make_release_rows("com.acme.app", 4, resigned_files, "4.0"),
        *make_release_rows(
            "com.acme.app",
            4,
            {**base_files, "/assets/extra.gz": b"gz"},
            "4.0",
            sha="f" * 64,
        ),
        *make_release_rows(
            "org.copy.app",
            7,
            {
                **base_files,
                SIGNATURE_BLOCK_PATH: second_block,
                **make_smali_class("org.copy.Added"),
            },
        ),
        *make_release_rows(
            "de.twin.one",
            1,
            {
                MANIFEST_PATH: manifest("de.twin.one", CAMERA, INTERNET),
                **AD_LIBRARY_FILES,
                **UTILITY_FILES,
            },
        ),
        *make_release_rows(
            "de.twin.two",
            1,
            {**AD_LIBRARY_FILES, **UTILITY_FILES, "/assets/empty.txt": ""},
        ),
        *make_release_rows("dotless", 1, {MANIFEST_PATH: None}),
        *make_release_rows(
            "net.known.app", 1, make_decoded_tree("net.known.app", 1), sha=known_sha
        ),
        *make_release_rows(
            "net.half.app", 1, {MANIFEST_PATH: manifest("net.half.app")}
        ),
    ]
    truncated_row, wrong_extension_row, text_and_blob_row = make_release_rows(
        "net.damaged_app", 1, {"/a.png": b"whole", "/b.txt": "b", "/c.txt": "c"}
    )
    return [
        *rows,
        truncated_row | {"content_blob": b"wh"},
        wrong_extension_row | {"extension": "TXT"},
        text_and_blob_row | {"content_blob": b""},
    ]


def _make_tracker_rows() -> list[dict]:
    return [
        *build.make_tracker_rows(
            ("Replay", ["pixel"], [".replay."]),
            ("Adzuvo", ["ads.adzuvo.example", "adzuvo.example"], ["com.adzuvo."]),
            (
                "Adzuvo Video",
                ["adzuvo.example", "", None],
                ["com.adzuvo.sdk.video", "com.adzuvo."],
            ),
            (
                "Béacon",
                ["px[0-9]+.beacon.example", "px[0-9"],
                ["io.beacon.v[0-9]+", "io.(v2"],
            ),
            ("Pair", ["one.example|two.example"], ["com.one|com.two"]),
            ("Upper", ["Upper.example", r"\.escaped\.example"], ["Org.Util"]),
            (None, ["shared.example"], None),
        ),
        *build.make_tracker_rows(
            ("Adzuvo", None, ["com.adzuvo"]),
            ("Util", [], ["org.util"]),
            source="second",
            first_position=10,
        ),
        *build.make_tracker_rows(
            ("Nowhere", ["top.example"], ["com"]), source=None, first_position=20
        ),
    ]


def _packages(first_signer: Signer, second_signer: Signer) -> dict[str, bytes]:
    members = {
        "AndroidManifest.xml": b"\3\0",
        "classes.dex": b"dex" * 99,
        f"assets/{'é' * 40}.txt": b"",
    }
    signed = first_signer.sign(members)
    uncompressed_zip = make_zip({"a.txt": "checksummed"}, zipfile.ZIP_STORED)
    return {
        "sound": make_zip(signed),
        "sound again é": make_zip(signed),
        "known": make_zip(first_signer.sign(members, "sha1")),
        "twice signed": make_zip(signed | second_signer.sign(members, name="SECOND")),
        "unsigned": make_zip(
            {
                **members,
                "assets/": b"",
                "../outside": b"x",
                "META-INF/deep/X.RSA": first_signer.block(b""),
            }
        ),
        "no block": make_zip({**members, MANIFEST_NAME: make_jar_manifest(members)}),
        "altered": make_zip(signed | {"classes.dex": b"other"}),
        "shadowed": make_zip([("classes.dex", b"other"), *signed.items()]),
        "undeclared": make_zip(signed | {"extra": b"x"}),
        "missing": make_zip(
            {name: content for name, content in signed.items() if name != "classes.dex"}
        ),
        "new manifest": make_zip(
            signed
            | {
                "extra": b"x",
                MANIFEST_NAME: make_jar_manifest(members | {"extra": b"x"}),
            }
        ),
        "false signature": make_zip(
            signed | {"META-INF/CERT.RSA": first_signer.block(b"something else")}
        ),
        "cut block": make_zip(
            signed | {"META-INF/CERT.RSA": signed["META-INF/CERT.RSA"][:-9]}
        ),
        "no signature file": make_zip(
            {
                name: content
                for name, content in signed.items()
                if not name.endswith(".SF")
            }
        ),
        "bad checksum": uncompressed_zip.replace(b"checksummed", b"overwritten"),
        "cut": make_zip(signed)[:-30],
        "no members": make_zip({}),
        "empty": b"",
    }


def _decoded(package_hashes: dict[str, str]) -> list[dict]:
    edge_case_files = {
        "/a/n.TXT": "x\r\ny\rz",
        "/a/log": "\ufeffmarked",
        "/a/n.tar.gz": "x",
        "/original/AndroidManifest.xml": b"\3\0\xff",
        "/_dir/empty.txt": "",
        "/.keep": "x",
        "/a b/100%=é.json": "{}",
        **AD_LIBRARY_FILES,
    }
    quoted_with_crlf = build.make_version_file(3, "'it''s'").replace("\n", "\r\n")
    trees = {
        f"/w2/{package_hashes['sound']}": make_decoded_tree(
            "com.acme.app", "'9'", files={"/second.txt": "copy"}
        ),
        f"/w1/{package_hashes['sound']}": make_decoded_tree(
            "com.acme.app", "'9'", SMS, files=edge_case_files
        ),
        f"/w0/{package_hashes['sound']}": {
            "/apktool.yml": build.make_version_file(9, "1.10")
        },
        f"/w1/{package_hashes['known']}": make_decoded_tree("net.known.app", 1),
        f"/w1/{package_hashes['altered']}": make_decoded_tree("new.app", 3)
        | {"/apktool.yml": quoted_with_crlf},
        f"/w1/{package_hashes['cut']}": make_decoded_tree("../outside", 1),
        f"/w1/{sha256('net.half.app 1')}": make_decoded_tree(
            "net.half.app", 1, files={"/icon.png": b"png"}
        ),
        "/w1/older": make_decoded_tree("org.copy.app", 2, SMS)
        | {"/apktool.yml": build.make_version_file(2, "null")},
        "/w1/cut": make_decoded_tree("de.twin.one", 1)
        | {MANIFEST_PATH: manifest("de.twin.one")[:-5]},
        "/w1/lettered": make_decoded_tree("de.twin.two", "'9b'"),
        "/w1/unversioned": {MANIFEST_PATH: manifest("de.twin.two")},
    }
    return [
        row
        for root, files in trees.items()
        for row in build.make_decoded_file_rows(root, files)
    ]


def _make_archive_rows() -> list[dict]:
    code_files = {
        **AD_LIBRARY_FILES,
        "/Top.smali": LOCATION_CALL,
        "/res/": "",
        "/../outside.smali": DEVICE_ID_CALL,
    }
    files = make_decoded_tree(
        "de.twin.one", 2, CAMERA, SMS, SMS, INTERNET, files=code_files
    )
    update_zip = make_zip([("/Top.smali", DEVICE_ID_CALL), *files.items()])
    return [
        make_archive_row("/landing/0/update.zip", update_zip[:-40]),
        *(
            make_archive_row(f"/landing/{day}/update.zip", update_zip, day)
            for day in range(1, 6)
        ),
        make_archive_row(
            "/landing/1/same-version.zip",
            make_zip(make_decoded_tree("de.twin.one", 1, SMS)),
        ),
        make_archive_row(
            "/landing/1/no-baseline.zip",
            make_zip(make_decoded_tree("de.twin.two", 5, SMS)),
        ),
        make_archive_row(
            f"/landing/1/{sha256('com.acme.app 1')}.zip",
            make_zip(
                make_decoded_tree("com.acme.app", 99, SMS, files=AD_LIBRARY_FILES)
            ),
        ),
        make_archive_row(
            "/landing/2/invalid.zip",
            make_zip(make_decoded_tree("9lives", 1, files=AD_LIBRARY_FILES)),
        ),
        make_archive_row("/landing/2/empty.zip", b""),
    ]


def _make_download_rows() -> list[dict]:
    columns = ("record_id", "app_id", "created_at", "apk_sha256")
    rows = [
        (1, "com.acme.app", at(days=10), sha256("com.acme.app 1")),
        (2, "com.acme.app", at(hours=1), sha256("com.acme.app 1")),
        (3, None, at(days=100), sha256("com.acme.app 2")),
        (4, "com.acme.app", at(days=400), sha256("com.acme.app 3")),
        (5, "com.acme.app", at(days=300), sha256("com.acme.app 4")),
        (6, "com.acme.app", at(minutes=1), None),
        (7, "org.copy.app", None, sha256("org.copy.app 7")),
        (9, "de.twin.one", at(microseconds=-1), sha256("de.twin.one 1")),
        (8, "de.twin.one", at(microseconds=-1), "never stored"),
    ]
    return [dict(zip(columns, row)) for row in rows * 2]


def _make_snapshot_rows() -> list[dict]:
    columns = ("record_id", "app_id", "retrieved_at", "listing")
    rows = [
        (1, "com.acme.app", at(hours=1), {"title": "Tied", "genre": "games"}),
        (
            2,
            "com.acme.app",
            at(hours=1),
            {"title": "Acme", "developer": "Acme", "score": 4.5},
        ),
        (
            3,
            "com.acme.app",
            at(days=350),
            {"genre": "tools", "version": "1.0", "installs": 10, "ad_supported": True},
        ),
        (4, "com.acme.app", at(days=399), None),
        (
            5,
            "de.twin.one",
            at(),
            {
                "genre": "games",
                "version": "2.0",
                "developer": "Twin",
                "ad_supported": False,
            },
        ),
        (6, "de.twin.two", None, {"developer": "Twin"}),
        (
            7,
            "org.copy.app",
            at(),
            {
                "version": "varies",
                "developer": "",
                "genre": "tools",
                "ad_supported": False,
            },
        ),
        (8, "dotless", at(), {"developer": ""}),
        (9, "not.stored", at(), {}),
        (10, None, at(), {"developer": "Twin"}),
        (11, "not.stored", at(days=-1), {"developer": "Twin"}),
        (12, "not.stored", at(days=-2), {"developer": "Acme"}),
    ]
    return [dict(zip(columns, row)) for row in rows * 2]


def _make_request_rows() -> list[dict]:
    convert = "convert_and_move_apk"
    retrieve = "retrieve_apk"
    analyse = "analyse_apks"
    text_search = "task_text_search"
    code_scan = "task_code_scan"
    apps_key = "app_parquet_basenames"
    store_query = {
        "query_method": None,
        "query_json_string": "",
        "automatic_apk_retrieval": 1,
    }
    return 2 * [
        make_request_row("unknown", "RETRIEVE_APK", {"appid": "x"}),
        make_request_row("no action", None, None),
        make_request_row("cut", retrieve, '{"appid": "com.acme.app"', created_at=at()),
        make_request_row(
            "trailing", retrieve, '{"appid": "com.acme.app"} x', created_at=at()
        ),
        make_request_row("list", analyse, '[{"task_name": 1, "task_arguments": {}}]'),
        make_request_row("store", "query_googleplay", store_query),
        make_request_row("store bare", "query_googleplay", {}),
        make_request_row(
            "just in time", retrieve, {"appid": "com.acme.app"}, created_at=at()
        ),
        make_request_row(
            "too early",
            retrieve,
            {"appid": "com.acme.app"},
            created_at=at(microseconds=-1),
        ),
        make_request_row(
            "at once",
            retrieve,
            {"appid": "de.twin.one"},
            created_at=at(microseconds=-1),
        ),
        make_request_row("numeric app", retrieve, {"appid": 5}, created_at=at()),
        make_request_row("untimed", retrieve, {"appid": "com.acme.app"}),
        make_request_row(
            "convert late", convert, {"apk_filename": "sound again é.apk"}, priority=1
        ),
        make_request_row(
            "convert next", convert, {"apk_filename": "/srv/buffer/sound again é.apk"}
        ),
        make_request_row(
            "convert absolute",
            convert,
            {"apk_filename": "sound.apk", "is_absolute_filepath": True},
        ),
        make_request_row(
            "convert quoted",
            convert,
            {"apk_filename": "sound.apk", "is_absolute_filepath": "true"},
        ),
        make_request_row("convert numeric", convert, {"apk_filename": 7}),
        make_request_row("no arguments", analyse, {"task_name": text_search}),
        make_request_row(
            "null arguments",
            analyse,
            {"task_name": text_search, "task_arguments": None},
        ),
        make_request_row(
            "listed arguments",
            analyse,
            {"task_name": "task_url_extraction", "task_arguments": []},
        ),
        make_request_row(
            "numeric name", analyse, {"task_name": 5, "task_arguments": {}}
        ),
        make_request_row(
            "doubled",
            analyse,
            '{"task_name": "task_code_scan", "task_arguments": {"limit": {"a": 1, "a": 2}}}',
        ),
        make_analysis_request_row("no prefix", "text_search"),
        make_analysis_request_row("unknown task", "task_icon_scan"),
        make_analysis_request_row(
            "foreign argument", "task_permission_scan", search_terms=["x"]
        ),
        make_analysis_request_row("quoted limit", "task_permission_scan", limit="5"),
        make_analysis_request_row("boolean limit", "task_permission_scan", limit=True),
        make_analysis_request_row(
            "fractional limit", "task_permission_scan", limit=1.0
        ),
        make_analysis_request_row(
            "null apps", "task_permission_scan", **{apps_key: None}
        ),
        make_analysis_request_row("null term", text_search, search_terms=["a", None]),
        make_analysis_request_row("numeric term", text_search, search_terms=["a", 1]),
        make_analysis_request_row("no terms", text_search, search_terms=[]),
        make_analysis_request_row(
            "null list", "task_tracker_domain_scan", tracker_list_name=None
        ),
        make_analysis_request_row("permissions", "task_permission_scan", limit=2),
        make_analysis_request_row("no apps", "task_permission_scan", **{apps_key: []}),
        make_analysis_request_row(
            "urls",
            "task_url_extraction",
            limit=-1,
            **{apps_key: ["??.*", "de.*", "*.app"]},
        ),
        make_analysis_request_row(
            "classes", "task_tracker_classname_scan", tracker_list_name="second"
        ),
        make_analysis_request_row(
            "domains",
            "task_tracker_domain_scan",
            tracker_list_name="main",
            **{apps_key: ["de.twin.???"]},
        ),
        make_analysis_request_row(
            "unknown list", "task_tracker_domain_scan", tracker_list_name="retired"
        ),
        make_analysis_request_row(
            "text",
            text_search,
            search_terms=["PRIVACY", "consent"],
            extensions=["xml"],
            filename="PÓLICY",
            limit=3,
        ),
        make_analysis_request_row(
            "alike",
            text_search,
            search_terms=["consent", "privacy"],
            extensions=["XML"],
            filename="pólicy",
            limit=0,
        ),
        make_analysis_request_row(
            "exact text",
            text_search,
            search_terms=["privacy"],
            case_sensitive=True,
            extensions=None,
        ),
        make_analysis_request_row(
            "any text",
            text_search,
            search_terms=[""],
            **{apps_key: ["net.damaged_app", "net_half_app", "%"]},
        ),
        make_analysis_request_row(
            "code",
            code_scan,
            search_terms=["getdeviceid"],
            limit=2,
            with_class_name=False,
        ),
        make_analysis_request_row(
            "library code",
            code_scan,
            search_terms=["v0"],
            package_name="Com.Adzuvo",
            with_inferred_developers=False,
        ),
        make_analysis_request_row(
            "two lines", code_scan, search_terms=[".class", ".super"]
        ),
    ]
