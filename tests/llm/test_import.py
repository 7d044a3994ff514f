"""The jobs can be imported before a Spark session exists."""

import subprocess
import sys
from pathlib import Path


def test_jobs_import_without_a_session():
    root = Path(__file__).resolve().parents[2]
    subprocess.run([sys.executable, "-c", "import welltally.llm.jobs"], cwd=root, check=True)
