"""Catalog of the input tables and their declared schemas.

Each table is the file or directory ``<data_dir>/<name>.parquet``. A directory may be partitioned
by ``crawl`` and ``subset``. Declaring the schemas avoids inferring them from the Parquet footers
and allows every table to be read as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webgloss.sources import storage

DEGREE_COLUMNS = ("webgraph_outdegree", "webgraph_indegree")
TOPIC_SCORE_COLUMNS = (
    "topic_technology",
    "topic_science",
    "topic_education",
    "topic_medical",
)

REGISTERED_DOMAIN = "url_host_registered_domain"
HOST_KEY = ("surt_host_name",)
HOST_CRAWL_KEY = ("surt_host_name", "crawl")
CAPTURE_KEY = ("url_surtkey", "crawl", "fetch_time")
# A URL can be fetched twice in one second, so only the WARC file and offset identify a capture.
CAPTURE_ID = ("warc_filename", "warc_record_offset")

TOPIC_FIELDS_DDL = ", ".join(f"{name} double" for name in TOPIC_SCORE_COLUMNS)

SCHEMAS = {
    "url_index": """url_surtkey string, url_host_registered_domain string,
        fetch_time timestamp_ntz, content_languages string, warc_filename string,
        warc_record_offset bigint, warc_record_length bigint, crawl string, subset string""",
    "host_index": """surt_host_name string, url_host_tld string,
        url_host_registered_domain string, hcrank double, hcrank10 double, crawl string""",
    "link_degrees": """surt_host_name string, webgraph_outdegree bigint,
        webgraph_indegree bigint, crawl string""",
    "topic_scores": f"surt_host_name string, {TOPIC_FIELDS_DDL}, in_corpus boolean, crawl string",
    "capture_scores": f"""url_surtkey string, fetch_time timestamp_ntz, {TOPIC_FIELDS_DDL},
        crawl string""",
    "scored_pages": "score int, metadata struct<url: string, dump: string, language_score: double>",
    "directory_lines": "line_id bigint, file_name string, line string",
    "list_lines": "line_id bigint, list_name string, file_name string, line_no int, line string",
    "source_documents": "document_id bigint, doc_kind string, file_name string, body string",
    "wiki_responses": """response_id bigint, wiki string, request string, category string,
        body string""",
    "wiki_pages": """page_ord bigint, wiki_lang string, list_id string, wiki_page string,
        wikitext string""",
    "fetched_urls": "fetch_id bigint, url string, warc_filename string, warc_record_offset bigint",
    "builder_settings": "setting_kind string, setting_name string, setting_value string",
    "pages": "page_id bigint, url string",
}


def table_path(data_dir: str, name: str) -> str:
    return storage.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        storage.literal(table_path(data_dir, name))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table's existing and newly arriving files as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if storage.is_file(spark, path):
        # The file stream source only accepts directories and globs, so match the file with a glob.
        return reader.parquet(
            storage.join(storage.literal(data_dir), f"{{{name}}}.parquet")
        )
    return reader.parquet(storage.literal(path))
