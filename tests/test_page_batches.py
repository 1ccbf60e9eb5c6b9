"""Tests for the Arrow batch size limit that bounds parser input regardless of pages per task."""

from datetime import datetime

import pyarrow as pa
import pytest
from pagepivot.functions import markup
from pagepivot.operators.extract import parse_pages
from pagepivot.sources.inputs import read_input
from tests.support import SHOP_URL, write_tables

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def bulky_pages(tmp_path_factory):
    """Write 36 synthetic captures with 1 MiB in each HTML column and return their directory."""
    html = f"<div>Tea</div><!{'x' * 2**20}>"
    timestamp = datetime(2024, 1, 1)
    capture = {"url": SHOP_URL, "captured_at": timestamp, "stored_at": timestamp}
    capture |= {"html": html, "html_before_hover": html}
    captures = [capture | {"capture_id": capture_id} for capture_id in range(36)]
    return write_tables(tmp_path_factory.mktemp("bulky pages"), page_captures=captures)


@pytest.fixture
def one_core(spark, monkeypatch):
    """Yield the session with Spark's default Arrow batch size and a default parallelism of 1."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    spark.conf.unset(BATCH_BYTES)
    yield spark
    spark.conf.unset(BATCH_BYTES)


@pytest.fixture
def batch_sizes(tmp_path, monkeypatch):
    """Return a function that lists the size in bytes of each batch passed to the parser."""
    log_path = tmp_path / "sizes"
    original_read = markup._read_in_pieces

    def log_batch_size(batch):
        columns = [batch] if isinstance(batch, pa.Array) else batch
        with log_path.open("a") as log_file:
            print(sum(column.nbytes for column in columns), file=log_file)
        return batch

    def read_with_logging(read, result, batches):
        return original_read(read, result, map(log_batch_size, batches))

    monkeypatch.setattr(markup, "_read_in_pieces", read_with_logging)
    return lambda: [int(size) for size in log_path.read_text().split()]


def test_parse_pages_preserves_user_configured_batch_size(one_core, bulky_pages):
    one_core.conf.set(BATCH_BYTES, "1m")
    parse_pages(read_input(one_core, bulky_pages, "page_captures"))
    assert one_core.conf.get(BATCH_BYTES) == "1m"
