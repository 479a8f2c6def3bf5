"""Read an explicit list of files with Spark's file sources, regardless of file name or location.

Spark skips files whose names start with ``_`` or ``.``, even when given the exact path. Such hidden files are
therefore mounted under an alias through Hadoop's ViewFs, for that scan only. They are still read in byte ranges
inside the JVM, with the session's own connectors, credentials and codecs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill import storage

# Non-data files left by jobs, copy tools and desktop systems: markers, incomplete output and checksums.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(started|committed)_\d+|_(common_|spark_)?metadata|_temporary|\.spark-staging-.*|\.DS_Store"
    r"|.*(\._COPYING_|_\$folder\$|\.(crc|md5|sha1|sha256|sha512))",
    re.DOTALL,
)
_HIDDEN_FILE_PATTERN = re.compile(r"/[_.][^/]*$|\._COPYING_$")


def list_data_files(spark: SparkSession, path: str) -> list[storage.StoredFile]:
    """List the file at ``path``, or the files under it recursively, excluding job markers and checksum files."""
    return storage.list_files(spark, path, skip=_METADATA_FILE_PATTERN.fullmatch)


def _uri_to_alias(uri: str) -> str:
    """Hex-encode a URI as a file name, keeping the extension that Spark uses to detect compression."""
    return uri.encode().hex() + re.search(r"(\.[a-z0-9]+)?$", uri)[0]


def scan_files(
    spark: SparkSession,
    files: Sequence[storage.StoredFile],
    file_format: str,
    **options: str,
) -> DataFrame:
    """Read ``files`` as ``file_format``, adding each row's ``file_uri`` and its split's ``file_block_start``."""
    aliases = {
        _uri_to_alias(file.uri): file.uri
        for file in files
        if _HIDDEN_FILE_PATTERN.search(file.uri)
    }
    mount_table = "m" + hashlib.sha256(" ".join(aliases).encode()).hexdigest()[:32]
    mount_links = {
        f"fs.viewfs.mounttable.{mount_table}.link./{alias}": uri
        for alias, uri in aliases.items()
    }
    paths = [
        storage.escape_glob(file.path)
        for file in files
        if not _HIDDEN_FILE_PATTERN.search(file.uri)
    ]
    paths += [f"viewfs://{mount_table}/{alias}" for alias in aliases]
    df = (
        spark.read.format(file_format)
        .options(recursiveFileLookup=True, **mount_links, **options)
        .load(paths)
    )
    uri = F.col("_metadata.file_path")
    if aliases:
        decoded_uri = F.unhex(F.substring_index("_metadata.file_name", ".", 1)).cast(
            "string"
        )
        uri = F.when(uri.startswith(f"viewfs://{mount_table}/"), decoded_uri).otherwise(
            uri
        )
    return df.select("*", uri.alias("file_uri"), "_metadata.file_block_start")
