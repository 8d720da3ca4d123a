import os
import random
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.made_up import CLASHING_NAMES, make_edge_case_documents
from tests.support.plans import UNSCALABLE_PLAN_PATTERN, checking_plans, scalable


@pytest.fixture(scope="session")
def spark(spark: SparkSession) -> SparkSession:
    """Return a session with whole-stage codegen, as in production, and Arrow batches so small that groups span them."""
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.wholeStage", "true")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    return session


@pytest.fixture
def dice() -> random.Random:
    return random.Random(3)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_rows(sample_folder) -> list[dict]:
    """Return the sample and edge-case documents, with extra columns whose names collide with internal columns."""
    rows = (
        pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
        + make_edge_case_documents()
    )
    return [row | dict.fromkeys(CLASHING_NAMES, "mine") for row in rows]


def _write_document_dataset(documents: pa.Table, output_dir, sample_folder: str) -> str:
    pq.write_table(documents, output_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample_folder}/benchmark.parquet"),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_folder(odd_rows, sample_folder, tmp_path_factory) -> str:
    return _write_document_dataset(
        pa.Table.from_pylist(odd_rows),
        tmp_path_factory.mktemp("odd-corpus"),
        sample_folder,
    )


@pytest.fixture(scope="session")
def empty_folder(odd_rows, sample_folder, tmp_path_factory) -> str:
    return _write_document_dataset(
        pa.Table.from_pylist(odd_rows)[:0],
        tmp_path_factory.mktemp("empty-corpus"),
        sample_folder,
    )


@pytest.fixture
def odd_docs(spark, odd_folder) -> DataFrame:
    return spark.read.parquet(f"{odd_folder}/documents.parquet")


@pytest.fixture
def without_python() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a plan check that rejects Python UDFs and keyless joins. It also runs on every table the test writes."""
    check_plan = partial(
        scalable, unwanted=f"{UNSCALABLE_PLAN_PATTERN}|Python|InArrow|InPandas"
    )
    with checking_plans(check_plan):
        yield check_plan
