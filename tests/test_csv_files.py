"""A cohort imported from CSV files gives the prepared values worked out by hand."""

import math

from pyspark.sql import functions as F

from assaylab.plans import prepare
from assaylab.sources.csv_files import cells, import_csv, read_matrix_csv

# Both files are made up for the test.
MATRIX = ",sample_1,sample_2\nGene1,2.3,2.0\nGene2,7.1,5.1\ngene3,9.6,8.8\n"
METADATA = "SampleID,Gender,das,Response status\nsample_1,Male,2.5,Responder\nsample_2,Female,3.1,non_responder\nsample_9,NA,,None\n"


def test_two_samples_are_prepared(spark, tmp_path):
    (tmp_path / "matrix.csv").write_text(MATRIX)
    (tmp_path / "meta.csv").write_text(METADATA)
    root = import_csv(spark, str(tmp_path / "matrix.csv"), str(tmp_path / "meta.csv"), str(tmp_path / "cohort"))
    z = {(r.sample_id, r.probe_id): r.z for r in prepare.zscore_features(spark, root).collect()}
    assert len(z) == 6 and all(math.isclose(v, 1 if s == 1 else -1) for (s, _), v in z.items())
    das = {r.sample_id: r.das_z for r in prepare.zscore_covariate(spark, root).collect()}
    assert math.isclose(das[1], -math.sqrt(0.5)) and math.isclose(das[2], math.sqrt(0.5))
    meta = {r.sample_id: (r.y, r.gender_code) for r in prepare.preprocess_metadata(spark, root).collect()}
    assert meta[1] == (1, 1) and meta[2] == (0, 0) and len(meta) == 3 and min(meta) < 0


def test_quotes_missing_values_and_short_lines(spark, tmp_path):
    line = spark.createDataFrame([('"a, ""b""",,2,""',)], "v string")
    assert line.select(cells(F.col("v"))).first()[0] == ['a, "b"', "", "2", ""]
    (tmp_path / "m.csv").write_text('"","s, 1",s2\n\n"g,1",NA,3\ng2,-1e3\n')
    samples, values = read_matrix_csv(spark, str(tmp_path / "m.csv"))
    assert [tuple(r) for r in samples.collect()] == [(1, "s, 1"), (2, "s2")]
    assert {tuple(r) for r in values.collect()} == {(1, "g,1", None), (2, "g,1", 3.0), (1, "g2", -1000.0)}
