"""Read and write archives of result listing pages, stored as one gzipped UTF-8 file per page.

Each page is identified by ``page=<listing id>_<offset>`` in a directory or file name in its path.
"""

import gzip
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from posixpath import dirname
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.text import long_integer
from matchlake.operators.rows import total
from matchlake.sources.files import HadoopFileSystem
from matchlake.website import RESULTS

_FILE_NAME_TEMPLATE = "%s/page=%s_%s.html.gz"
_LISTINGS_PER_FOLDER = 10_000
_PAGE_PATH_PATTERN = r".*/page=(-?[0-9]+)_(-?[0-9]+)"


def _save_pages(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each page to a hidden temporary file and then rename it, so task failures and retries are safe."""
    fs, root = FileSystem.from_uri(folder)
    for batch in batches:
        relative_paths = batch["name"].to_pylist()
        for subdir in set(map(dirname, relative_paths)):
            fs.create_dir(f"{root}/{subdir}")
        for relative_path, html in zip(relative_paths, batch["html"].to_pylist()):
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, compression="gzip") as stream:
                stream.write(html)
            fs.move(temp_path, f"{root}/{relative_path}")
        yield pa.record_batch({"saved": [batch.num_rows]})


def write_archive(pages_df: DataFrame, folder: str) -> int:
    """Write the latest successful download of each results page to a new directory and return the file count.

    Tasks write the files directly. Spark's writer would need a directory per page and commit them sequentially.
    """
    fs = HadoopFileSystem(pages_df.sparkSession, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    fs.make_folder(folder)
    # Arrow uses the s3:// scheme where Hadoop uses s3a://.
    archive_uri = quote(fs.absolute(folder), safe=":/@").replace("s3a://", "s3://")
    subdir = F.floor(F.col("listing_id") / _LISTINGS_PER_FOLDER)
    relative_path = F.format_string(
        _FILE_NAME_TEMPLATE, subdir, "listing_id", "page_offset"
    )
    downloaded_df = pages_df.filter(
        (F.col("kind") == RESULTS.name) & F.isnotnull("html")
    )
    latest_df = downloaded_df.groupBy(relative_path.alias("name")).agg(
        F.max_by("html", "fetch_id").cast("binary").alias("html")
    )
    saved_counts_df = latest_df.mapInArrow(
        partial(_save_pages, archive_uri), "saved long"
    )
    return saved_counts_df.select(total("saved")).first()[0]


def _unzip(content: bytes) -> str | None:
    """Decompress a page, or return None if the file is corrupt. Spark's text reader would fail the job instead."""
    try:
        return gzip.decompress(content).decode(errors="replace")
    except (EOFError, gzip.BadGzipFile, zlib.error):
        return None


def _unzip_all(contents: pa.Array) -> pa.Array:
    return pa.array(map(_unzip, contents.to_pylist()), pa.string())


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per archived file: ``path, kind, listing_id, page_offset, html``. Unreadable values are null."""
    path = F.col("path")
    return spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
        path,
        F.lit(RESULTS.name).alias("kind"),
        long_integer(F.regexp_extract(path, _PAGE_PATH_PATTERN, 1)).alias("listing_id"),
        long_integer(F.regexp_extract(path, _PAGE_PATH_PATTERN, 2))
        .try_cast("int")
        .alias("page_offset"),
        F.arrow_udf(_unzip_all, "string")("content").alias("html"),
    )
