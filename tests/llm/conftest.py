"""Puts the library on the path of Spark's Python workers."""

import os
import pathlib

os.environ["PYTHONPATH"] = os.pathsep.join([str(pathlib.Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])
