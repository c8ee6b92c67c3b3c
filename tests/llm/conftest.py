import pytest

#: Made-up rows that every corpus operator must take: nulls, empty and very long texts, repeats, clashing names.
ODD_ROWS = [
    (1, "The quick brown fox jumps over the lazy dog by the river bank at noon today", "x", 1),
    (2, "The quick brown fox jumps over the lazy dog by the river bank at noon today", "y", 2),
    (2, "The quick brown fox jumps over the lazy dog by the river bank at noon today", "y", 2),
    (3, None, None, None),
    (4, "", "z", 3),
    (5, "  \n\t ", "z", 3),
    (6, "ünï cödé 日本語 <|endoftext|> it's 1234 😀   end ", "z", 3),
    (7, "word " * 30_000, "z", 3),
    (8, "a" * 20_000, "z", 3),
    (None, "The quick brown fox jumps over the lazy dog by the river bank at noon today", "n", 4),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with extra columns named like those that the operators make."""
    return spark.createDataFrame(ODD_ROWS, "doc_id long, text string, id string, block int").coalesce(2)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")


def texts_by_id(docs):
    return {row.doc_id: row.text or "" for row in docs.select("doc_id", "text").collect()}
