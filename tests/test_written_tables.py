import tempfile

from cohortspark.plans import cleaning_jobs, cohort_jobs


def test_jobs_leave_their_tables_behind(spark, small_root):
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    cohort = cohort_jobs.write_first_year_cohort(spark, small_root, f"{folder}/cohort")
    assert cohort.exceptAll(cohort_jobs.first_year_cohort(spark, small_root)).isEmpty() and cohort.count() > 0
    steps = cleaning_jobs.write_clean_modelling_table(spark, small_root, f"{folder}/modelling")
    table = spark.read.parquet(f"{folder}/modelling/table")
    assert table.count() == cleaning_jobs.clean_modelling_table(spark, small_root).count()
    assert steps.count() == cleaning_jobs.cleaning_stage_counts(spark, small_root).count()
