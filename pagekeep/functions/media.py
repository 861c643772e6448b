"""Detect media types from file extensions and magic bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagekeep.functions.text import ColumnOrName, normalize_label, map_lookup

HTML = "text/html"

# The record Content-Type for each file extension. All other files default to HTML.
TYPE_BY_EXTENSION = {
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "png": "image/png",
    "gif": "image/gif",
    "css": "text/css",
    "js": "application/javascript",
    "pdf": "application/pdf",
    "txt": "text/plain",
}

# The leading magic bytes of each binary type.
TYPE_BY_SIGNATURE = {
    b"\xff\xd8\xff": "image/jpeg",
    b"\x89PNG": "image/png",
    b"GIF8": "image/gif",
    b"%PDF": "application/pdf",
}


def get_extension(file_path: ColumnOrName) -> Column:
    """Return the lowercase extension after the last dot in the file name. Leading dots are ignored."""
    return F.lower(
        F.regexp_extract(
            F.substring_index(file_path, "/", -1), r"(?s)^\.*+.+\.([^.]*)\z", 1
        )
    )


def content_type_from_path(file_path: ColumnOrName) -> Column:
    """Infer the content type from the extension of `file_path`."""
    return map_lookup(TYPE_BY_EXTENSION, get_extension(file_path), HTML)


def media_type(content_type: ColumnOrName) -> Column:
    """Return `content_type` in lowercase without its parameters, or `unk` if it is blank."""
    return normalize_label(F.substring_index(content_type, ";", 1), "unk")


def extension_for_content_type(content_type: ColumnOrName) -> Column:
    """Return an extension that `content_type_from_path` maps back to `content_type`, or `html` if there is none."""
    extension_by_type = {
        media_type: extension for extension, media_type in TYPE_BY_EXTENSION.items()
    }
    return map_lookup(extension_by_type, media_type(content_type), "html")


def is_binary(content: Column) -> Column:
    """Check whether `content` starts with a binary signature or contains a NUL byte. Anything else counts as text."""
    signature_matches = [
        F.startswith(content, F.lit(signature)) for signature in TYPE_BY_SIGNATURE
    ]
    return F.greatest(*signature_matches) | F.contains(content, F.lit(b"\0"))


def sniff_content_type(content: Column) -> Column:
    """Detect the content type from the leading bytes of `content`, falling back to `empty` or `other`."""
    detected_type = F.when(F.length(content) == 0, "empty")
    for signature, media_type in TYPE_BY_SIGNATURE.items():
        detected_type = detected_type.when(
            F.startswith(content, F.lit(signature)), media_type
        )
    return detected_type.when(content.cast("string").rlike(r"^\s*<"), HTML).otherwise(
        "other"
    )
