"""Partner studies against a plain version that reads the same lines with Python's csv module."""

import csv
import os
import re
from collections import defaultdict

import pytest

from assaylab.plans import studies
from assaylab.sources.csv_files import MISSING

NUMBER = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")

# Made up: quotes, short and long lines, repeated names and probes, absent columns, names shared by studies.
MATRIX = {
    1: ["", '"ID_REF","s, 1",s2,s2,"say ""x"""', "g1,1.5,NA,3,4,99", '"g2",<2.0,"2,5", 7 ,-1e-3', "  ", "g1,8,8,8,8", "g3,,x", "g4"],
    2: ["ID_REF,s2,S2,s2 ,only here", "g1,1,2,3,4", 'NA,nan,NaN,null,"N/A"', "", "g5,+.5,5.,1e3,Infinity"],
    3: ["ID_REF,a"], 4: ["", ""],
}
METADATA = {
    1: ["SampleID,Gender,das,Response status,Notes", 's2,Male,2.5,Responder,"a, b ""c"""', "s2,Female,1,non_responder,", '"s, 1",NA,<3,non-responder', "say \"x\",,,", "gone,Male,1,Responder,"],
    2: ["Response status,das,disease activity score (das28),SampleID", "RESPONDER,9,4.5,s2", " responder,9,NA,S2", "NA,9,,only here", "Non_responder,1,1,NA"],
    3: ["Age,SampleID", "5,a"], 5: ["SampleID", "a"],
}


def parsed(files):
    for study, lines in files.items():
        rows = [(no, next(csv.reader([line]))) for no, line in lines if line.strip()]
        yield study, rows[0][1] if rows else [], rows[1:]


def plain_cells(files):
    for study, header, rows in parsed(files):
        for no, row in rows:
            for k, name in enumerate(header[1:], 1):
                cell = row[k] if k < len(row) and row[k] not in MISSING else None
                value = float(cell) if cell is not None and NUMBER.fullmatch(cell) else None
                yield study, no, k, row[0], name, value, cell if value is None else None


def plain_metadata(files):
    for study, header, rows in parsed(files):
        for no, row in rows:
            cell = lambda name: next((row[k] for k, h in enumerate(header) if h == name and k < len(row) and row[k] not in MISSING), None)
            long = "disease activity score (das28)"
            score = cell(long if long in header else "das")
            y = {"responder": 1, "non_responder": 0}.get((cell("Response status") or "").lower())
            yield study, no, cell("SampleID"), cell("Gender"), float(score) if score and NUMBER.fullmatch(score) else None, y


def plain_import(matrix, metadata):
    meta, names, values = {}, {}, defaultdict(dict)
    for study, _, name, gender, das, y in plain_metadata(metadata):
        if name is not None:
            meta.setdefault((study, name), (y, das, gender))
    for study, header, _ in parsed(matrix):
        for k, name in enumerate(header[1:], 1):
            names.setdefault((study, name), k)
    lines = {}
    for study, no, k, probe, name, value, _ in plain_cells(matrix):
        if lines.setdefault((study, probe), no) == no and names[study, name] == k:
            values[study, name][probe] = value
    joined = {key: meta[key] for key in names if key in meta}
    for study in {s for s, _ in joined}:
        mine = [k for k in joined if k[0] == study]
        bad = [k for k in mine if joined[k][:2] == (None, None)]
        if 100 * len(bad) < 15 * len(mine):
            for k in bad:
                del joined[k]
    return [(*k, *m, sum(v is not None for v in values[k].values())) for k, m in joined.items()]


def numbered(files):
    return {study: list(enumerate(lines, 1)) for study, lines in files.items()}


@pytest.fixture(scope="module", params=["made up", "sf0.01", "odd"])
def files(request, spark, data_dir, tmp_path_factory):
    """A folder with both tables, and their lines by study."""
    if request.param == "made up":
        root = str(tmp_path_factory.mktemp("studies"))
        for name, table in (("matrix_lines", MATRIX), ("metadata_lines", METADATA)):
            rows = [(s, no, line) for s, lines in numbered(table).items() for no, line in lines]
            spark.createDataFrame(rows[::-1], "study_id long, line_no long, line string").repartition(3).write.parquet(f"{root}/{name}.parquet")
        return root, numbered(MATRIX), numbered(METADATA)
    root, tables = os.path.join(data_dir, request.param), []
    for name in ("matrix_lines", "metadata_lines"):
        lines = defaultdict(list)
        for r in spark.read.parquet(f"{root}/{name}.parquet").orderBy("study_id", "line_no").collect():
            lines[r.study_id].append((r.line_no, r.line))
        tables.append(lines)
    return root, *tables


def same(got, want):
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_matrix_cells(spark, files):
    same(studies.read_matrix_csv(spark, files[0]), plain_cells(files[1]))


def test_metadata_rows(spark, files):
    same(studies.read_metadata_csv(spark, files[0]), plain_metadata(files[2]))


def test_import_writes_samples_measurements_and_rejected_cells(spark, files, tmp_path):
    got = studies.import_studies(spark, files[0], str(tmp_path))
    same(got, plain_import(files[1], files[2]))
    kept = {tuple(r)[:2] for r in got.collect()}
    written = spark.read.parquet(f"{tmp_path}/measurements")
    assert written.count() == written.select("study_id", "sample_name", "probe_id").distinct().count()
    assert {tuple(r) for r in written.select("study_id", "sample_name").distinct().collect()} <= kept
    assert spark.read.parquet(f"{tmp_path}/rejected").count() == sum(c[6] is not None for c in plain_cells(files[1]))
