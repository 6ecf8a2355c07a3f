"""Large-scale connected components and related jobs for PySpark."""

import sys

from pyspark import cloudpickle

from linkfold.operators.components import Labeling, connected_components, label_nodes
from linkfold.operators.graph import Graph
from linkfold.plans.scratch import temporary_tables

__all__ = [
    "Graph",
    "Labeling",
    "connected_components",
    "label_nodes",
    "temporary_tables",
]

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
