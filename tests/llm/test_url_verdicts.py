from pyspark.sql import functions as F

from orderlens.llm import queries, url_filter


def test_hosts_held_out(spark, data_dir):
    """Verdicts on whole hosts whose labels the trees never saw, against always giving the commoner one."""
    pages = spark.read.parquet(f"{data_dir}/sf0.1/pages.parquet")
    known = url_filter.with_features(pages, queries.URL_RULES)
    held_out = F.pmod(F.xxhash64("host", F.lit(1)), F.lit(4)) == 0
    truth = known.where(held_out & F.col("blocked").isNotNull()).select("page_id", (F.col("blocked") == 1).alias("bad"))
    judged = url_filter.judge_labelled(known.withColumn("blocked", F.when(~held_out, F.col("blocked"))))
    rows = judged.join(truth, "page_id").select((F.col("verdict") == "block").alias("found"), "bad").collect()
    right = sum(r.found == r.bad for r in rows) / len(rows)
    commoner = sum(r.bad for r in rows) / len(rows)
    assert len(rows) > 100
    assert right > max(commoner, 1 - commoner) + 0.1, (right, commoner)


def test_pages_without_a_rule_get_both_verdicts(spark, data_dir):
    found = queries.page_verdicts(spark, f"{data_dir}/sf0.1").where("rule is null").groupBy("verdict").count().collect()
    assert {r.verdict for r in found} == {"allow", "block"}
