from ordermill.llm.__main__ import main


def test_query_writes_target_files_and_result(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    target = tmp_path / "archives"
    output = tmp_path / "report"
    main(
        [
            "archived_pages",
            str(data_dir),
            "--target",
            str(target),
            "--output",
            str(output),
        ]
    )
    assert list(target.glob("*/*.warc.gz"))
    assert (
        spark.read.parquet(str(output)).count()
        == spark.read.parquet(str(data_dir / "pages.parquet")).count()
    )
