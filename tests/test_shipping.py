"""Verify that task functions deserialize on executors without the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from coaudience.graph import components, cores
from coaudience.sketches import activity
from coaudience.sources import archives, listing
from coaudience.streaming import histories

TASKS = [
    archives._save_files,
    archives._read_files,
    listing._expand_entries,
    activity._build_misra_gries_summary,
    histories._prune_timestamp_batches,
    components._label_chunks,
    cores._peel_block,
]

LOAD_WITHOUT_PACKAGE = """
import pickle, sys
sys.modules["coaudience"] = None
pickle.load(sys.stdin.buffer)
"""


def test_task_functions_deserialize_without_package_installed():
    command = [sys.executable, "-c", LOAD_WITHOUT_PACKAGE]
    subprocess.run(command, input=cloudpickle.dumps(TASKS), check=True, timeout=120)
