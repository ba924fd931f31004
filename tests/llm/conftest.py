"""A fixture for synthetic corpus tables and a deterministic Hypothesis profile."""

import pytest
from hypothesis import HealthCheck, settings

from ebbline.sources.literals import literal_table
from tests.llm.corpus import with_clashing_columns

settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")

_SCHEMAS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


@pytest.fixture
def make_corpus(spark, tmp_path):
    """Factory that writes tables with extra clashing columns and returns their directory."""

    def write_corpus(**tables) -> str:
        for name, rows in tables.items():
            df = with_clashing_columns(literal_table(spark, rows, _SCHEMAS[name]))
            df.coalesce(3).write.parquet(f"{tmp_path}/corpus/{name}.parquet")
        return f"{tmp_path}/corpus"

    return write_corpus
