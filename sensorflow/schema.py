"""Names, schemas and settings shared by the telemetry jobs.

A reading is one sensor sample: a time, a device id, five measurements and
two on/off flags.  Raw readings arrive as text (CSV cells, JSON message
values, JSON batch files); the jobs cast them, cluster them per tier and
store the scored rows as JSON lines.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine keys of a raw reading, in the order the readings schema lists them.
READING_KEYS = ("ts", "device", "co", "humidity", "light", "lpg", "motion", "smoke", "temp")

# The five measurements, in feature-vector order.
MEASUREMENTS = ("co", "humidity", "lpg", "smoke", "temp")

# The two flags, encoded as 0 or 1 and never used as features.
FLAGS = ("light", "motion")

# Every raw reading is read with this all-text schema; nothing is inferred.
RAW_READING = T.StructType([T.StructField(k, T.StringType(), True) for k in READING_KEYS])

# Result tiers and the running totals of valid readings that close them.
TIERS = ("model_1", "model_2", "model_3")
TIER_LIMITS = (5000, 10000, 15000)

# Clustering settings: k-means with these parameters, as the models record them.
KMEANS_K = 3
KMEANS_SEED = 1
KMEANS_MAX_ITER = 20
KMEANS_TOL = 1e-4
KMEANS_INIT_MODE = "k-means||"
KMEANS_INIT_STEPS = 2
KMEANS_DISTANCE = "euclidean"

# A batch closes at this many readings, or on the first reading this many
# seconds after the batch clock started.
BATCH_MAX_ROWS = 1000
BATCH_MAX_SECONDS = 300

# The telemetry topic that readings are published to.
TOPIC = "telemetry-raw"

# A stored feature vector, as Spark ML writes a vector to JSON:
# dense {"type":1,"values":[...]} or sparse {"type":0,"size":n,"indices":[...],"values":[...]}.
VECTOR_JSON = T.StructType(
    [
        T.StructField("type", T.IntegerType(), True),
        T.StructField("size", T.IntegerType(), True),
        T.StructField("indices", T.ArrayType(T.IntegerType()), True),
        T.StructField("values", T.ArrayType(T.DoubleType()), True),
    ]
)

# One line of a stored result file.  Measurements are read straight from the
# JSON number text as doubles, so a stored 19.8 compares equal to 19.8.
SCORED_LINE = T.StructType(
    [
        T.StructField("ts", T.StringType(), True),
        T.StructField("device", T.StringType(), True),
        T.StructField("co", T.DoubleType(), True),
        T.StructField("humidity", T.DoubleType(), True),
        T.StructField("light", T.IntegerType(), True),
        T.StructField("lpg", T.DoubleType(), True),
        T.StructField("motion", T.IntegerType(), True),
        T.StructField("smoke", T.DoubleType(), True),
        T.StructField("temp", T.DoubleType(), True),
        T.StructField("features", VECTOR_JSON, True),
        T.StructField("prediction", T.IntegerType(), True),
    ]
)

# Columns of a scanned result row, in output order.
RESULT_COLUMNS = (
    "tier", "source", "ts", "device", "co", "humidity", "light", "lpg",
    "motion", "smoke", "temp", "features", "prediction",
)
