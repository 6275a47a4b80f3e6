"""Jobs with more than one result: every table they write, and the messages they show."""

from __future__ import annotations

from ledgerlight.plans import films, sheets

from conftest import data_dir, normalized


def test_film_study_writes_each_step(spark, tmp_path):
    directory, out = data_dir("sf0.001"), str(tmp_path / "study")
    strong = films.film_correlation_study(spark, directory, out).collect()
    assert normalized(strong) == normalized(films.film_corr_strong_pairs(spark, directory).collect())
    for name, job in {"profile_raw": films.movie_column_profile, "prepared": films.film_prepare,
                      "pearson": films.film_corr_pearson, "pairs": films.film_corr_pairs}.items():
        assert normalized(spark.read.parquet(f"{out}/{name}").collect()) == normalized(job(spark, directory).collect())
    complete = spark.read.parquet(f"{out}/profile_complete").collect()
    assert complete and all(row.null_fraction == 0 for row in complete)


def test_gap_analysis_replaces_its_report_and_tells_the_count(spark, tmp_path, capsys):
    directory, out = data_dir("sf0.001"), str(tmp_path / "report")
    spark.range(3).write.parquet(out)
    rows = sheets.sheet_gap_analysis(spark, directory, out).count()
    assert rows == sheets.sheet_diff_count(spark, directory).first()[0]
    assert capsys.readouterr().out == f"{rows} cells contain different data.\n"
    assert spark.read.parquet(out).count() == spark.table("sheet_gap_report").count() == rows
