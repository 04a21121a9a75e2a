"""Tests for input partition and reader batch sizes when scanning the wide pitch table."""

from pitchlake.sources.warehouse import Warehouse

BATCH_SIZE_CONF = "spark.sql.parquet.columnarReaderBatchSize"
MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


def test_scan_limits_files_per_task_and_reader_batch_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    warehouse = Warehouse(session, str(tmp_path))
    df = session.range(24).selectExpr(
        "string(id) game_id", "'2024-06' game_month", "id part"
    )
    df.write.partitionBy("game_month", "part").parquet(warehouse.pitches.path)

    rows_per_task = (
        warehouse.pitches.read().select("game_id").rdd.glom().map(len).collect()
    )
    assert rows_per_task == [8, 8, 8]
    assert int(session.conf.get(BATCH_SIZE_CONF)) < 1000


def test_preserves_user_configured_scan_sizes(spark, tmp_path):
    session = spark.newSession()
    config = {BATCH_SIZE_CONF: "8192", MAX_PARTITION_BYTES_CONF: "1g"}
    for name, value in config.items():
        session.conf.set(name, value)
    Warehouse(session, str(tmp_path))
    assert {name: session.conf.get(name) for name in config} == config
