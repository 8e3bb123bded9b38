from rollbook.session import build_session


def test_startup_config_overrides_session_defaults(spark):
    session = build_session()
    assert session.conf.get("spark.sql.session.timeZone") == "Pacific/Auckland"
    assert (
        session.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"
    )
