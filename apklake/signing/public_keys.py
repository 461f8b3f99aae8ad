"""Verify a signature over a digest for the three key types that JAR signing supports.

Follows RFC 8017 for RSA and FIPS 186-4 for DSA and ECDSA. No private key material is handled.
"""

from apklake.signing import der

RSA = "1.2.840.113549.1.1.1"
DSA_OID = "1.2.840.10040.4.1"
EC_OID = "1.2.840.10045.2.1"

Point = tuple[int, int] | None

# P-256, P-384 and P-521: the prime, then the order and the generator's x and y in hex. All have a = -3.
_CURVES = {
    "1.2.840.10045.3.1.7": (
        2**256 - 2**224 + 2**192 + 2**96 - 1,
        "ffffffff00000000ffffffffffffffffbce6faada7179e84f3b9cac2fc632551",
        "6b17d1f2e12c4247f8bce6e563a440f277037d812deb33a0f4a13945d898c296",
        "4fe342e2fe1a7f9b8ee7eb4a7c0f9e162bce33576b315ececbb6406837bf51f5",
    ),
    "1.3.132.0.34": (
        2**384 - 2**128 - 2**96 + 2**32 - 1,
        "ffffffffffffffffffffffffffffffffffffffffffffffffc7634d81f4372ddf581a0db248b0a77aecec196accc52973",
        "aa87ca22be8b05378eb1c71ef320ad746e1d3b628ba79b9859f741e082542a385502f25dbf55296c3a545e3872760ab7",
        "3617de4a96262c6f5d9e98bf9292dc29f8f41dbd289a147ce9da3113b5f0b8c00a60b1ce1d7e819d7a431d7c90ea0e5f",
    ),
    "1.3.132.0.35": (
        2**521 - 1,
        "01ffffffffffffffffffffffffffffffffffffffffffffffffffffffffffffffff"
        "fa51868783bf2f966b7fcc0148f709a5d03bb5c9b8899c47aebb6fb71e91386409",
        "00c6858e06b70404e9cd9e3ecb662395b4429c648139053fb521f828af606b4d3d"
        "baa14b5e77efe75928fe1dc127a2ffa8de3348b3c1856a429bf97e7e31c2e5bd66",
        "011839296a789a3bc0045c8a5fb42c7d1bd998f54449579b446817afbd17273e66"
        "2c97ee72995ef42640c550b9013fad0761353c7086a272c24088be94769fd16650",
    ),
}


def verify_signature(
    key_info: der.Element, signature: bytes, digest_algorithm: str, digest: bytes
) -> bool:
    """Verify ``signature`` over ``digest`` with a certificate's public key. Raises ``ValueError`` on malformed data."""
    algorithm, key_bits = key_info.children()
    key_type, *parameters = algorithm.children()
    key = key_bits.value[1:]
    if key_type.object_id() == RSA:
        return _recover_rsa_digest(key, signature) == (digest_algorithm, digest)
    verifier = {DSA_OID: _verify_dsa, EC_OID: _verify_ecdsa}.get(key_type.object_id())
    if verifier is None or not parameters:
        return False
    r, s = _parse_integers(der.read(signature))
    return verifier(parameters[0], key, r, s, digest)


def _recover_rsa_digest(key: bytes, signature: bytes) -> tuple[str, bytes] | None:
    modulus, exponent = _parse_integers(der.read(key))
    padded = pow(int.from_bytes(signature), exponent, modulus).to_bytes(
        (modulus.bit_length() + 7) // 8
    )
    digest_info = der.read(padded, padded.index(b"\0", 10) + 1)
    algorithm, digest = digest_info.children()
    algorithm_oid, *parameters = algorithm.children()
    # Validate padding and parameters strictly: lenient parsing allows signature forgery with a small exponent.
    has_valid_padding = padded == b"\0\1" + (b"\0" + digest_info.encoded).rjust(
        len(padded) - 2, b"\xff"
    )
    has_no_parameters = [parameter.encoded for parameter in parameters] in (
        [],
        [b"\5\0"],
    )
    return (
        (algorithm_oid.object_id(), digest.value)
        if has_valid_padding and has_no_parameters
        else None
    )


def _verify_dsa(
    parameters: der.Element, key: bytes, r: int, s: int, digest: bytes
) -> bool:
    prime, order, generator = _parse_integers(parameters)
    u1, u2 = _compute_verification_scalars(order, r, s, digest)
    return (
        pow(generator, u1, prime)
        * pow(der.read(key).integer(), u2, prime)
        % prime
        % order
        == r
    )


def _verify_ecdsa(
    curve: der.Element, key: bytes, r: int, s: int, digest: bytes
) -> bool:
    if curve.object_id() not in _CURVES:
        return False
    prime, *hex_values = _CURVES[curve.object_id()]
    order, *generator = (int(hex_value, 16) for hex_value in hex_values)
    y_offset = len(key) // 2 + 1
    public_point = int.from_bytes(key[1:y_offset]), int.from_bytes(key[y_offset:])
    terms = list(
        zip(
            _compute_verification_scalars(order, r, s, digest),
            (tuple(generator), public_point),
        )
    )
    total = None
    for bit in reversed(range(order.bit_length())):
        total = _add_points(total, total, prime)
        for scalar, point in terms:
            if scalar >> bit & 1:
                total = _add_points(total, point, prime)
    return total is not None and total[0] % order == r


def _compute_verification_scalars(
    order: int, r: int, s: int, digest: bytes
) -> tuple[int, int]:
    if not (0 < r < order and 0 < s < order):
        raise ValueError("the signature is out of range")
    truncated_digest = int.from_bytes(digest) >> max(
        0, 8 * len(digest) - order.bit_length()
    )
    s_inverse = pow(s, -1, order)
    return truncated_digest * s_inverse % order, r * s_inverse % order


def _add_points(first: Point, second: Point, prime: int) -> Point:
    if first is None or second is None:
        return first or second
    (x1, y1), (x2, y2) = first, second
    if x1 == x2 and (y1 + y2) % prime == 0:
        return None
    numerator, denominator = (
        (3 * x1 * x1 - 3, 2 * y1) if x1 == x2 else (y2 - y1, x2 - x1)
    )
    slope = numerator * pow(denominator, -1, prime) % prime
    x3 = (slope * slope - x1 - x2) % prime
    return x3, (slope * (x1 - x3) - y1) % prime


def _parse_integers(sequence: der.Element) -> list[int]:
    return [child.integer() for child in sequence.children()]
