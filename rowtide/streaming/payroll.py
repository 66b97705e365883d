"""Headcount and payroll of each department, kept current from employee and department changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.session import paths
from rowtide.specs import DEPT, EMP
from rowtide.streaming.jobs import TableStream


def payroll(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """``employees`` and ``payroll`` of each department that exists or that an employee names.

    Employees are counted before the join, so a large department is one row in it. Those without
    a department form one row of their own; a missing salary adds nothing.
    """
    staff = emp.groupBy("deptno").agg(F.count("*").alias("employees"), F.sum(F.coalesce("sal", F.lit(0.0))).alias("payroll"))
    return dept.select("deptno", "dname").join(staff, "deptno", "full_outer").select(
        "deptno", "dname", F.coalesce("employees", F.lit(0)).cast("bigint").alias("employees"), F.coalesce("payroll", F.lit(0.0)).alias("payroll"))


@dataclass
class PayrollStream:
    """Both tables as streamed targets, and a report that each batch writes anew from their state.

    A move, a raise or a delete needs an employee's earlier department and pay. The state of the
    targets settles that by position, so late and repeated records change nothing. A batch that
    runs again replaces its own report.
    """

    spark: SparkSession
    path: str
    compact_every: int | None = 20  # batches between compactions of the two targets

    def __post_init__(self):
        self.emp, self.dept = (
            TableStream(self.spark, spec, f"{self.path}/{spec.name}", compact_every=self.compact_every) for spec in (EMP, DEPT))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.emp.process(batch, batch_id)
        self.dept.process(batch, batch_id)
        payroll(self.emp.read(), self.dept.read()).write.mode("overwrite").parquet(f"{self.path}/report/batch={batch_id}")

    def read(self) -> DataFrame:
        """The report of the newest finished batch."""
        written = [p.rsplit("/", 1)[0] for p in paths(self.spark, f"{self.path}/report/batch=*/_SUCCESS")]
        if not written:
            return payroll(self.emp.read(), self.dept.read())
        return self.spark.read.parquet(max(written, key=lambda p: int(p.rsplit("=", 1)[1])))
