"""Objects pickled by value work on executors that do not have the package installed."""

import pickle
import subprocess
import sys

import numpy as np

from streetpulse.graph.adjacency import Adjacency
from streetpulse.plans.sharing import PickleByValue

WORKER_SCRIPT = """
import pickle, sys, numpy
sys.modules["streetpulse"] = None
print(pickle.load(sys.stdin.buffer).search(numpy.array([0]))[0][1])
"""


def test_object_pickled_by_value_works_without_package_installed():
    graph = Adjacency(np.array([0]), np.array([1]), np.array([7.0]), cells=2)
    assert (
        float(
            subprocess.check_output(
                [sys.executable, "-c", WORKER_SCRIPT],
                input=pickle.dumps(PickleByValue(graph)),
            )
        )
        == 7
    )
