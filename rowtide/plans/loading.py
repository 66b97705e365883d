"""Loading tables with identity keys and constraint checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import relational as Q
from rowtide.operators import tables as T
from rowtide.session import load, scalar, work_dir
from rowtide.specs import INITIAL_TEST, PERSON

# Literal rows appended by insert_with_identity: (first_name, last_name, email).
NEW_PEOPLE = [
    ("Ilsa", "Varden", "ilsa.varden@letters.test"),
    ("Ilsa", "Varden", "ilsa.varden@letters.test"),
    ("Oren", "Tal ", "oren.tal@corp.example"),
]


def load_initial_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backup rows checked against the declared limits and loaded with new gap-free ids.

    Rejected rows go to a quarantine with their reasons; valid rows are numbered
    1, 2, ... in source id order and appended to the target; the last id issued
    is recorded beside it.
    """
    out = work_dir(spark, "initial-test")
    src = load(spark, data_dir, "initial_test_bkp")
    cols = [c for c in INITIAL_TEST.column_names if c != "id"]
    checked = src.select(F.col("id").alias("source_id"), *cols)
    valid, rejected = T.conform(checked, INITIAL_TEST)
    rejected.write.parquet(f"{out}/rejected")
    # Repeated source ids are numbered adjacently; their other columns fix the order among them.
    numbered = T.assign_identity(valid, ["source_id", *cols], column="id", maximum=INITIAL_TEST.identity_max)
    numbered.select(F.col("id").cast("int").alias("id"), *cols).write.mode("append").parquet(f"{out}/target")
    target = spark.read.parquet(f"{out}/target")
    target.agg(F.max("id").cast("bigint").alias("last_id")).write.parquet(f"{out}/identity")
    return target


def resume_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish a load that was interrupted: the valid backup rows that the target lacks, with new ids.

    The rows are appended in a folder of this run, beside the target's own files, which stay as they are.
    The last id issued is recorded there, too.
    """
    out = work_dir(spark, "resume-load")
    cols = [c for c in INITIAL_TEST.column_names if c != "id"]
    source = load(spark, data_dir, "initial_test_bkp").select(F.col("id").alias("source_id"), *cols)
    target = load(spark, data_dir, "initial_test")
    last_id = scalar(target.agg(F.max("id").alias("last_id")), "last_id") or 0
    valid, _ = T.conform(source, INITIAL_TEST)
    lacking = T.not_yet_loaded(valid, target, cols, "source_id")
    numbered = T.assign_identity(lacking, ["source_id", *cols], column="id", last_id=last_id, maximum=INITIAL_TEST.identity_max)
    numbered.select(F.col("id").cast("int").alias("id"), *cols).write.mode("append").parquet(f"{out}/added")
    added = spark.read.parquet(f"{out}/added")
    added.agg(F.coalesce(F.max("id"), F.lit(last_id)).cast("bigint").alias("last_id")).write.parquet(f"{out}/identity")
    return added


def conform_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backup rows that break the declared column rules, with every reason."""
    src = load(spark, data_dir, "initial_test_bkp")
    cols = [c for c in INITIAL_TEST.column_names if c != "id"]
    _, rejected = T.conform(src.select(F.col("id").alias("source_id"), *cols), INITIAL_TEST)
    return rejected.select(F.col("source_id").cast("bigint").alias("source_id"), "reasons")


def key_violations(spark: SparkSession, data_dir: str, existing: DataFrame | None = None) -> DataFrame:
    return T.key_violations(load(spark, data_dir, "initial_test_bkp"), "id", existing)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["id", "first_name", "last_name", "email", "updated_at"]
    target = load(spark, data_dir, "person_prev").select(*cols)
    rows = load(spark, data_dir, "person_src").select(*cols)
    return T.insert_if_absent(target, rows, ["id"])


def update_where(spark: SparkSession, data_dir: str, person_id: int = 8,
                 email: str = "changed.8@mailbox.test") -> DataFrame:
    people = load(spark, data_dir, "person_src").select("id", "first_name", "last_name", "email", "updated_at")
    return T.update(people, F.col("id") == person_id, {"email": F.lit(email)})


def insert_with_identity(spark: SparkSession, data_dir: str, rows=None) -> DataFrame:
    """Literal people appended after the last id ever issued (the top id of either person table).

    The new rows are appended to a target folder and the new last id recorded.
    """
    out = work_dir(spark, "insert-identity")
    ids = load(spark, data_dir, "person_src").select("id").unionByName(load(spark, data_dir, "person_prev").select("id"))
    last_id = scalar(ids.agg(F.max("id").alias("m")), "m") or 0
    lit_rows = T.insert_values(spark, rows or NEW_PEOPLE, ["first_name", "last_name", "email"],
                               "first_name STRING, last_name STRING, email STRING")
    new = T.number_after(lit_rows, last_id, "id", PERSON.identity_max)
    new.write.mode("append").parquet(f"{out}/target")
    written = spark.read.parquet(f"{out}/target")
    written.agg(F.max("id").alias("last_id")).write.parquet(f"{out}/identity")
    return written


def probe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero rows with the backup table's columns; fails when the table is missing."""
    return T.probe(load(spark, data_dir, "initial_test_bkp"))


def repeated_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People entered again under a new id, and the lowest id of each, which is kept.

    The groups are written first: the join then splits one that holds a large share of the rows.
    """
    people, columns = load(spark, data_dir, "person_src"), ["first_name", "last_name", "email"]
    path = f"{work_dir(spark, 'repeated-people')}/groups"
    Q.repeated_groups(people, "id", columns).write.parquet(path)
    return Q.repeats(people, spark.read.parquet(path), "id", columns)
