"""Column expressions for file names, file signatures and Base64."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magic bytes of each supported image format, as regexes over hex digits.
IMAGE_SIGNATURES = {
    "png": "89504E470D0A1A0A",
    "jpeg": "FFD8FF",
    "tiff": "49492A00|4D4D002A",
    "bmp": "424D",
    "webp": "52494646.{8}57454250",
}
SIGNATURE_BYTES = 12
# Trailer of a complete PNG, JPEG or GIF file, keyed by file signature.
_IMAGE_TRAILERS = {"89504E47": "49454E44AE426082", "FFD8FF": "FFD9", "47494638": "003B"}
# Patterns for a non-interlaced 8-bit greyscale, RGB or RGBA PNG header, and for the formats the JVM can decode.
_SIMPLE_PNG_PATTERN = f"{IMAGE_SIGNATURES['png']}.{{32}}080[026].{{4}}00"
_PNG_HEADER_BYTES = 29
_JVM_FORMATS_PATTERN = "|".join(
    ["47494638", *(IMAGE_SIGNATURES[name] for name in ("png", "jpeg", "tiff", "bmp"))]
)

# Captures the URL path per RFC 3986, appendix B. Spark's parse_url rejects URLs that contain spaces.
_URL_PATH_PATTERN = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"
_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*+={0,2}\z"


def path_basename(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def percent_decode(text: Column) -> Column:
    """Percent-decode a URI path, treating plus signs as literals."""
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def asset_filename(post_id: Column, url: Column) -> Column:
    """Build ``<id>.<extension>``, falling back to the last path segment if the URL has no extension."""
    extension = F.substring_index(
        path_basename(F.regexp_extract(url, _URL_PATH_PATTERN, 1)), ".", -1
    )
    return F.concat(post_id, F.lit("."), extension)


def image_format(content: Column) -> Column:
    """Detect the image format from the magic bytes, returning null if it is unrecognised."""
    header = F.hex(F.substring(content, 1, SIGNATURE_BYTES))
    return F.coalesce(
        *(
            F.when(header.rlike(rf"\A(?:{signature})"), name)
            for name, signature in IMAGE_SIGNATURES.items()
        )
    )


def is_truncated_image(content: Column) -> Column:
    """Check whether a file has a PNG, JPEG or GIF signature but lacks the matching trailer."""
    head = F.hex(F.substring(content, 1, SIGNATURE_BYTES))
    tail = F.hex(F.substring(content, -8, 8))
    trailer_checks = (
        F.when(head.startswith(signature), tail.endswith(trailer))
        for signature, trailer in _IMAGE_TRAILERS.items()
    )
    return ~F.coalesce(*trailer_checks, F.lit(True))


def needs_jvm_codec(content: Column) -> Column:
    """Check whether the header indicates an image that the JVM can decode but Python cannot without Pillow."""
    return F.hex(F.substring(content, 1, _PNG_HEADER_BYTES)).rlike(
        rf"\A(?!{_SIMPLE_PNG_PATTERN})(?:{_JVM_FORMATS_PATTERN})"
    )


def _strip_newlines(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\r")), F.lit("\n"))


def encode_base64(content: Column) -> Column:
    """Encode bytes as padded standard Base64, without the line breaks that Spark inserts."""
    return _strip_newlines(F.base64(content))


def decode_base64(text: Column) -> Column:
    """Decode padded standard Base64, ignoring line breaks. Return null for invalid input."""
    stripped = _strip_newlines(text)
    return F.when(
        (F.octet_length(stripped) % 4 == 0) & stripped.rlike(_BASE64_PATTERN),
        F.unbase64(stripped),
    )
