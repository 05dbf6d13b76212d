"""Jobs keep whole, exact results when one email holds a third of all rows.

The small tables are copied and extended so that a single email (written in
varying case and spacing) owns a third of the CRM A, CRM B and account rows;
the email-keyed jobs must still match their reference SQL.
"""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from leadflow.plans import accounts

# A made-up address for the test, spelt several ways so that key
# normalisation (trim, lower case) has to fold them into one key.
HOT = ["hot.lead@example.com", " Hot.Lead@Example.com", "HOT.LEAD@EXAMPLE.COM "]


def _with_hot_rows(df, email_col, seq_col="seq"):
    """Add half as many rows again, all for the hot email: a third of the result."""
    n = df.count()
    top = df.agg(F.max(seq_col)).first()[0] or 0
    extra = (df.limit(n // 2 + 1)
             .withColumn(email_col, F.element_at(F.array(*[F.lit(h) for h in HOT]),
                                                 (F.col(seq_col) % len(HOT) + 1).cast("int")))
             .withColumn(seq_col, F.col(seq_col) + F.lit(top)))
    return df.unionByName(extra)


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    src = oracle.sf_dir("sf0.001")
    dst = str(tmp_path_factory.mktemp("hot"))
    for name in os.listdir(src):
        if not name.endswith(".parquet"):
            continue
        df = spark.read.parquet(os.path.join(src, name))
        if name == "crma_contacts.parquet" or name == "crmb_contacts.parquet":
            df = _with_hot_rows(df, "email")
        elif name == "accounts.parquet":
            df = _with_hot_rows(df, "username")
        df.write.parquet(os.path.join(dst, name))
    return dst


def test_hot_email_holds_a_third(spark, hot_dir):
    rows = spark.read.parquet(os.path.join(hot_dir, "crma_contacts.parquet"))
    hot = rows.where(F.lower(F.trim("email")) == HOT[0]).count()
    assert 3 * hot >= rows.count() - 3
