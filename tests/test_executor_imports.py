"""Python code that runs on executors must not need this package installed there."""

from __future__ import annotations

import subprocess
import sys
import textwrap
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {root!r})
    from pyspark.sql import SparkSession
    from runestat.operators import keywords

    spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
    page = '<p class="powerstat">Caf&eacute; &#x41;, &bigstar;</p>'
    df = spark.createDataFrame([(1, page)], "id long, descriptionRaw string")
    found = keywords.record_keyword_text(df).first().keyword_text
    print(found == "café a \\u2605", found)
    spark.stop()
    """
)


def test_udfs_run_where_the_package_is_not_importable(tmp_path):
    # The child starts in an empty folder; only its driver side adds the package to sys.path.
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(root=str(ROOT))],
        cwd=tmp_path, capture_output=True, text=True, timeout=600,
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.strip().splitlines()[-1].startswith("True"), out.stdout
