"""How the message stream keeps up: arrivals per hour and the delay from purchase to arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.periods import clock_bucket
from cardlens.operators.ingest import parse_transactions


def stream_service_report(messages: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: messages, the busiest second, and median, 99th percentile and longest delay in seconds.

    All messages count as arrivals. Delays are those of valid transactions at their first arrival.
    """
    hour = clock_bucket("1 hour", "arrival_time")
    arrivals = (messages.groupBy(clock_bucket("1 second", "arrival_time").alias("arrival_time")).agg(F.count("*").alias("n"))
                .groupBy(hour.alias("hour")).agg(F.sum("n").alias("messages"), F.max("n").alias("peak_per_second")))
    valid = parse_transactions(messages).where(~F.col("rejected"))
    first = valid.groupBy("txn_id").agg(F.min(F.struct("arrival_time", "msg_offset", "txn_time")).alias("first")).select("first.*")
    delay = ((F.unix_millis("arrival_time") - F.unix_millis("txn_time")) / 1000.0).alias("delay")
    # Ranks come from running counts, so an hour's delays are never held in memory together.
    counts = first.select(hour.alias("hour"), delay).groupBy("hour", "delay").agg(F.count("*").alias("n"))
    by_hour = Window.partitionBy("hour")
    ranked = counts.withColumn("through", F.sum("n").over(by_hour.orderBy("delay"))).withColumn("all", F.sum("n").over(by_hour))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("through") * 100 >= F.col("all") * percent, F.col("delay")))

    delays = ranked.groupBy("hour").agg(percentile(50).alias("median_delay"), percentile(99).alias("p99_delay"), F.max("delay").alias("max_delay"))
    return arrivals.join(delays, "hour", "left")
