"""Executor-side Python (archive expansion) runs without the package on the workers' path."""

from __future__ import annotations

import subprocess
import sys
import textwrap
from pathlib import Path

REPO = Path(__file__).resolve().parent.parent


def test_python_workers_need_no_installed_package(tmp_path):
    script = textwrap.dedent(f"""
        import io, os, sys, zipfile
        sys.path.insert(0, {str(REPO)!r})
        from pyspark.sql import SparkSession
        from civicdata.sources import archives, delimited
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.checkpoint.dir", {str(tmp_path / "cp")!r}).getOrCreate())
        os.makedirs({str(tmp_path / "z")!r})
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr("a.csv", "A;B\\n1;2\\n")
        open({str(tmp_path / "z" / "a.zip")!r}, "wb").write(buf.getvalue())
        archives.extract_archives(spark, {str(tmp_path / "z")!r}, {str(tmp_path / "out")!r}, flatten=True).count()
        print("ROWS", delimited.read_delimited(spark, {str(tmp_path / "out")!r}).count())
        spark.stop()
    """)
    env = {k: v for k, v in __import__("os").environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True,
                          timeout=600)
    assert "ROWS 1" in done.stdout, done.stderr[-2000:]
