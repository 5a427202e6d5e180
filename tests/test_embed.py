"""Model calls: short, failing and missing replies are retried text by text and recorded."""

from sitevec.operators.embed import embed


def _moody(texts):
    """Made-up model: drops a vector from every batch, never answers 'bad' and raises on 'worse'."""
    if "worse" in texts and len(texts) == 1:
        raise ValueError("no")
    vectors = [None if t == "bad" else [float(len(t))] for t in texts]
    return vectors if len(texts) == 1 else vectors[1:]


def test_every_text_is_answered_or_recorded(spark):
    rows = [(1, "one"), (2, "bad"), (3, "three"), (4, "worse"), (5, None)]
    df = spark.createDataFrame(rows, "id int, t string").coalesce(1)
    got = {r.id: r for r in embed(df, "t", _moody).collect()}
    assert [got[i].embedding for i in range(1, 6)] == [[3.0], None, [5.0], None, None]
    assert [got[i].attempts for i in range(1, 6)] == [2, 3, 2, 3, 0]
    assert [got[i].status == "ok" for i in range(1, 6)] == [True, False, True, False, False]
    assert got[1].error is None and got[2].error and got[4].error == "no"
