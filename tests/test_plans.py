"""Physical plans stay on the JVM and never pair rows blindly."""

import contextlib
import io

import pytest

from salesdeck.plans import  serving
from tests.conftest import tables_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark):
    plan = _plan(serving.branch_sales_table(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<row_id:bigint,order_id:string,location_bought:bigint,sales" in plan
    assert "discount" not in plan.split("ReadSchema")[1].split("\n")[0]
