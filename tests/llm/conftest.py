import pytest
from pyspark.sql import Row

LONG = " ".join(f"word{i % 97} of{i % 89} text{i}" for i in range(4000))
BASE = "the quick brown fox jumps over the lazy dog while seven wise wizards watch from a wide green hill " * 2


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows made up for the tests: nulls, empty and long texts, copies, repeats, and columns with clashing names."""
    texts = [
        None, "", " \n\t ", "one", "ONE", "one", "two words", BASE, BASE.upper(), BASE + "today", LONG, LONG + " end",
        "Ünïcödé naïve café", "12 34 !!", "漢字 かな", "a b  c\n\n d",
    ]
    rows = [Row(doc_id=i, text=t, lang="en" if i % 3 else None, slot="x", node=i, row="r") for i, t in enumerate(texts)]
    rows += [rows[7], rows[7], Row(doc_id=None, text="no id", lang=None, slot=None, node=None, row=None),
             Row(doc_id=None, text="one", lang="en", slot=None, node=None, row=None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, slot string, node long, row string").repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
