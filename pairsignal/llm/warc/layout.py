"""Layout of the chunked record table and the mapping from its columns to WARC headers (ISO 28500)."""

import base64
import re

from pyarrow import fs

from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 1 << 16
MANIFEST = "_manifest"

# Maps column names to WARC header fields. The two page ids are extension fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "page_id": "Page-ID",
    "refers_to_page_id": "Refers-To-Page-ID",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"


def format_digest(hex_digest: str) -> str:
    """Convert a hex SHA-1 digest to the WARC ``sha1:<base32>`` format."""
    return f"sha1:{base64.b32encode(bytes.fromhex(hex_digest)).decode()}"


def parse_digest(header_value: str) -> str | None:
    """Parse a base32 or base16 SHA-1 digest header into hex. Return None for any other format."""
    if re.fullmatch(r"sha1:[a-z2-7]{32}", header_value := header_value.lower()):
        return base64.b32decode(header_value[5:].upper()).hex()
    return (
        header_value[5:] if re.fullmatch(r"sha1:[0-9a-f]{40}", header_value) else None
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
