"""The late split gives the same rows however many files a delivery is written as."""

import datetime as dt

from seatwise.streaming import late

SCHEMA = ("attempt_id long, student_id long, course_code string, attempted_at timestamp_ntz, campus string, outcome string, "
          "latency_ms double, had_retry boolean, had_timeout boolean, batch_id long")


def test_file_count_does_not_matter(spark, tmp_path):
    start = dt.datetime(2026, 7, 20, 8)
    # made-up deliveries: (attempt, minutes after the start, delivery)
    rows = [(1, 0, 0), (2, 180, 0), (3, 10, 0), (4, 60, 1), (5, 150, 1), (6, 400, 1), (7, 200, 1), (8, 130, 2), (9, 390, 2)]
    data = [(i, 1, "C", start + dt.timedelta(minutes=m), "Central", "FULL", 1.0, False, False, b) for i, m, b in rows]
    found = []
    for files in (1, 4):
        for delivery in range(3):
            part = spark.createDataFrame([x for x in data if x[-1] == delivery], SCHEMA)
            part.repartition(files).write.mode("append").parquet(f"{tmp_path}/{files}/in")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/{files}/in")
        late.start_late_split(stream, f"{tmp_path}/{files}/out", f"{tmp_path}/{files}/chk").awaitTermination()
        found.append(sorted(x.attempt_id for x in late.read_late_rows(spark, f"{tmp_path}/{files}/out").collect()))
    assert found == [[4, 8], [4, 8]]
