"""Expiring alerts of keys that never pause, cut into blocks, against the row-by-row model."""

import random

import pytest

from tests import models
from tidepool.operators.expiry import expiring_alerts


@pytest.mark.parametrize("n", [1, 2, 3, 4])
@pytest.mark.parametrize("bucket_rows", [3, 50, None])
def test_blocks_do_not_change_alerts(spark, n, bucket_rows):
    """Readings made up for the test: hits expire everywhere, times go back and forth, some rows come twice."""
    rng = random.Random(n)
    rows = []
    for i in range(900):
        key = rng.choice(["hot", "hot", "hot", None, "a", "b"])
        rows.append((key, i, i * 1100 - rng.choice([0, 0, 0, 900, 4000, -6000]), rng.randrange(400, 2**60)))
    df = spark.createDataFrame(rows + rng.sample(rows, 90), "key string, seq long, t long, v long").repartition(5)
    got = expiring_alerts(df, "key", "seq", "t", "v", n, 5000, bucket_rows=bucket_rows).collect()
    want = models.expiring_alerts(rows, 400, n, 5000)
    assert want and sorted((str(r[0]), *r[1:]) for r in got) == sorted((str(w[0]), *w[1:]) for w in want)


def test_no_hits_give_no_alerts(spark):
    empty = spark.createDataFrame([], "key string, seq long, t long, v long")
    assert expiring_alerts(empty, "key", "seq", "t", "v", 3, 5000).isEmpty()
    timeless = spark.createDataFrame([("a", i, None, 1) for i in range(3)], empty.schema)
    assert expiring_alerts(timeless, "key", "seq", "t", "v", 3, 5000).isEmpty()
