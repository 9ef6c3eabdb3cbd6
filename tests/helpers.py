from pyspark.sql import functions as F

BASE_MS = 1_700_000_000_000


def cases_df(spark, spec, scope=None):
    """Build (seq, id, t, ts[, scope]) rows from 'A@0 B@1000 NULL@0 EMPTY@0' in arrival order."""
    rows = []
    for i, tok in enumerate(spec.split()):
        ident, t = tok.split("@")
        ident = None if ident == "NULL" else ("" if ident == "EMPTY" else ident)
        rows.append((i, ident, int(t), scope[i] if scope else 0))
    df = spark.createDataFrame(rows, "seq long, id string, t long, part int")
    return df.withColumn("ts", F.timestamp_millis(F.col("t") + F.lit(BASE_MS)))


def kept_seqs(df):
    return sorted(r["seq"] for r in df.select("seq").collect())
