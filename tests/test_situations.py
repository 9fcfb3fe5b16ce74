"""Customers that no policy tells apart are decided together."""

from pyspark.sql import functions as F

from offerlab.operators import replay as rp
from offerlab.plans.base import Inputs


def test_equal_customers_share_one_situation(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    one = inp.contexts().limit(1)
    many = one.withColumn("client_event_id", F.explode(F.array(*[F.lit(f"c{i}") for i in range(40)])))
    older = many.where("client_event_id = 'c0'").withColumn("client_event_id", F.lit("old")).withColumn("x3", F.lit(-1.0))
    numbered = rp.with_situation(many.unionByName(older), inp.catalog)
    assert numbered.count() == 41
    assert rp.situations(numbered).count() == 2
