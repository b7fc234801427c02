from orderhouse.llm.prefilter import may_match


def test_every_match_and_few_others_get_through(spark):
    table = spark.range(-5000, 5000).selectExpr("nullif(id, 7) as id", "'x' as text")
    keys = spark.createDataFrame([(i,) for i in [*range(-5000, 5000, 50), 7, None]], "id long")
    found = [r.id for r in may_match(table, keys, "id").collect()]
    assert set(range(-5000, 5000, 50)) <= set(found)
    assert len(found) < 220 and None not in found
    assert may_match(table, keys.limit(0), "id").isEmpty()
