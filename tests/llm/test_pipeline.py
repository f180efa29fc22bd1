import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_keep_columns_and_clean_documents(spark, medium, scratch_dir):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, medium).write.parquet(f"{scratch_dir}/{name}")
        written = spark.read.parquet(f"{scratch_dir}/{name}")
        assert written.columns == docs.columns, name
        docs = written
    assert 0.7 * before < docs.count() < before
    assert docs.where("text rlike '(token|secret) *= *\"?[0-9a-f]{40}'").count() == 0


def test_near_copies_go_however_files_are_split(spark, documents, scratch_dir):
    texts = [prose(n % 30, 80) for n in range(60)]
    documents(texts).repartition(12).write.parquet(f"{scratch_dir}/documents")
    setting = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "1")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        kept = corpus_pipeline.without_near_copies(spark, spark.read.parquet(f"{scratch_dir}/documents"), scratch_dir)
        spark.conf.set("spark.sql.files.minPartitionNum", "12")
        assert sorted(r.text for r in kept.select("text").collect()) == sorted(set(texts))
    finally:
        spark.conf.set(setting, before)
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_odd_tables_run_to_the_end(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 700
