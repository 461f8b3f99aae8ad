"""Helpers for signing test packages with the ``openssl`` CLI, using temporary keys generated for each test run."""

import base64
import hashlib
import subprocess
from pathlib import Path

from tests.support.build import as_bytes

MANIFEST_NAME = "META-INF/MANIFEST.MF"
_DIGEST_NAMES = {"sha256": "SHA-256", "sha1": "SHA1"}


def run_openssl(*args: object, given: bytes = b"") -> bytes:
    return subprocess.run(
        ["openssl", *map(str, args)], input=given, capture_output=True, check=True
    ).stdout


class Signer:
    def __init__(
        self,
        folder: Path,
        subject: str = "/O=Made Up/CN=Test Signer",
        key: tuple = ("rsa:2048",),
    ):
        folder.mkdir(parents=True)
        self._key = folder / "key.pem"
        self._certificate = folder / "certificate.pem"
        output_args = ["-keyout", self._key, "-out", self._certificate]
        run_openssl(
            "req",
            "-x509",
            "-nodes",
            "-utf8",
            "-days",
            20000,
            "-subj",
            subject,
            "-newkey",
            *key,
            *output_args,
        )
        self.fingerprint = hashlib.sha256(
            run_openssl("x509", "-in", self._certificate, "-outform", "DER")
        ).hexdigest()

    def block(self, content: bytes, options: tuple = ("-noattr",)) -> bytes:
        signer_args = ["-signer", self._certificate, "-inkey", self._key]
        return run_openssl(
            "cms",
            "-sign",
            "-binary",
            "-outform",
            "DER",
            *signer_args,
            *options,
            given=content,
        )

    def sign(
        self, members: dict, algorithm: str = "sha256", name: str = "CERT"
    ) -> dict:
        """Return the archive members with a JAR manifest, signature file and signature block added."""
        manifest = make_jar_manifest(members, algorithm)
        signature_file = _format_manifest_section(
            "Signature-Version: 1.0",
            f"{_DIGEST_NAMES[algorithm]}-Digest-Manifest: {digest(manifest, algorithm)}",
        )
        signature_members = {
            f"META-INF/{name}.SF": signature_file,
            f"META-INF/{name}.RSA": self.block(signature_file),
        }
        return {**members, MANIFEST_NAME: manifest, **signature_members}


def digest(content: bytes | str, algorithm: str) -> str:
    return base64.b64encode(hashlib.new(algorithm, as_bytes(content)).digest()).decode()


def make_jar_manifest(members: dict, algorithm: str = "sha256") -> bytes:
    entries = [
        _format_manifest_section(
            f"Name: {name}",
            f"{_DIGEST_NAMES[algorithm]}-Digest: {digest(content, algorithm)}",
        )
        for name, content in members.items()
    ]
    return b"".join([_format_manifest_section("Manifest-Version: 1.0"), *entries])


def _format_manifest_section(*headers: str, width: int = 41) -> bytes:
    """Format a manifest section, wrapping at a short byte width to split digests and multi-byte characters."""
    lines = [header.encode() for header in headers]
    wrapped = [
        b"\r\n ".join(
            line[start : start + width] for start in range(0, len(line), width)
        )
        for line in lines
    ]
    return b"\r\n".join([*wrapped, b"", b""])
