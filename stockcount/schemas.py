"""Declared schemas of the raw logs and of the prepared count table."""

from pyspark.sql import types as T

WORKERS = T.StructType([
    T.StructField("worker_id", T.StringType()),
    T.StructField("name", T.StringType()),
])

# First counts, columns in source order.
SBC_RAW = T.StructType([
    T.StructField("worker_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("system_qty", T.IntegerType()),
    T.StructField("real_qty", T.IntegerType()),
    T.StructField("qty_result", T.StringType()),
    T.StructField("start_worktime", T.StringType()),
    T.StructField("final_worktime", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("qty_diff", T.IntegerType()),
])

# Verification recounts, one row per round, columns in source order.
CC_RAW = T.StructType([
    T.StructField("plan_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("work_status", T.StringType()),
    T.StructField("first_worktime", T.StringType()),
    T.StructField("final_worktime", T.StringType()),
    T.StructField("final_round", T.IntegerType()),
    T.StructField("cc_status", T.StringType()),
    T.StructField("final_system_qty", T.IntegerType()),
    T.StructField("final_real_qty", T.IntegerType()),
    T.StructField("final_qty", T.IntegerType()),
    T.StructField("worker_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("product_id", T.StringType()),
])

# Column headers of the recount log as exported by the counting system
# (Korean), mapped to the names above.
CC_KOREAN_HEADERS = {
    "planID": "plan_id",
    "로케이션": "location",
    "작업상태": "work_status",
    "1차 작업시간": "first_worktime",
    "최종작업시간": "final_worktime",
    "최종 차수": "final_round",
    "최종판정": "cc_status",
    "최종전산": "final_system_qty",
    "최종실물": "final_real_qty",
    "최종수량": "final_qty",
    "작업자": "worker_id",
}

# The prepared count table: both logs in one shape ("counts").
COUNTS = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("plan_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("worker_id", T.StringType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("end_ts", T.TimestampNTZType()),
    T.StructField("round_no", T.IntegerType()),
    T.StructField("confirmed_round", T.IntegerType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("system_qty", T.IntegerType()),
    T.StructField("real_qty", T.IntegerType()),
    T.StructField("recorded_diff", T.IntegerType()),
])

COUNT_COLUMNS = [f.name for f in COUNTS.fields]

# Identifying columns copied onto per-count query outputs.
COUNT_ID = ["stage", "location", "product_id", "worker_id", "start_ts"]

# The key of a recount task.
TASK_KEY = ["plan_id", "location", "product_id"]
