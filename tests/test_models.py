"""Tree attributions against brute-force Shapley values, and model round trips."""

import itertools
import math
import os
import tempfile

import numpy as np
import pytest


def node(value, cover, feature=-1, threshold=0.0, left=-1, right=-1):
    return {"value": value, "cover": cover, "gain": 0.0, "left": left, "right": right, "feature": feature, "threshold": threshold}


# A made-up ensemble of two small trees; feature 0 appears twice on one path.
TREES = [
    {"weight": 1.0, "nodes": {
        0: node(0.0, 10, 0, 0.5, 1, 2), 1: node(0.0, 6, 1, 0.0, 3, 4), 2: node(2.0, 4),
        3: node(0.0, 4, 0, -0.5, 5, 6), 4: node(-1.0, 2), 5: node(3.0, 1), 6: node(0.5, 3)}},
    {"weight": 0.3, "nodes": {0: node(0.0, 8, 2, 1.0, 1, 2), 1: node(-2.0, 5), 2: node(4.0, 3)}},
]


def expected(tree, x, known):
    def go(i):
        n = tree["nodes"][i]
        if n["left"] < 0:
            return n["value"]
        if n["feature"] in known:
            return go(n["left"] if x[n["feature"]] <= n["threshold"] else n["right"])
        l, r = tree["nodes"][n["left"]], tree["nodes"][n["right"]]
        return (l["cover"] * go(n["left"]) + r["cover"] * go(n["right"])) / n["cover"]
    return go(0)


def brute_force(x, d):
    def v(s):
        return sum(t["weight"] * expected(t, x, set(s)) for t in TREES)
    phi = np.zeros(d)
    for i in range(d):
        others = [j for j in range(d) if j != i]
        for k in range(d):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d)
                phi[i] += w * (v(s + (i,)) - v(s))
    return phi, v(())


def planted(spark, n=3000, seed=3):
    # Made-up rows: the label follows feature a; b is noise.
    rng = np.random.default_rng(seed)
    a, b = rng.normal(size=n), rng.normal(size=n)
    label = (a > 0.2).astype(int)
    rows = [
        ("S%d" % (i % 7), __import__("datetime").date(2020, 1, 1) + __import__("datetime").timedelta(days=i // 7),
         float(a[i]), float(b[i]), int(label[i]), float(a[i] * 2))
        for i in range(n)
    ]
    return spark.createDataFrame(rows, "symbol string, date date, a double, b double, label_up_down int, target_return double")


WORKER_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
import numpy as np
import pandas as pd
from tickwise.operators.explain import prepare_trees, shap_values
from tickwise.session import local_session

trees = prepare_trees(TREES)
spark = local_session(2, "by-value")
x = np.random.default_rng(1).normal(size=(20, 3))
df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "i int, x array<double>")

def attribute(batches):
    for b in batches:
        phi, _ = shap_values(np.vstack(b["x"].to_numpy()), trees)
        yield pd.DataFrame({"i": b["i"], "total": phi.sum(axis=1)})

got = {r.i: r.total for r in df.mapInPandas(attribute, "i int, total double").collect()}
phi, _ = shap_values(x, trees)
assert all(abs(got[i] - phi[i].sum()) < 1e-12 for i in range(len(x)))
print("same")
"""


def test_worker_functions_run_without_the_package_installed():
    # Started from a folder where the package cannot be imported, as on
    # executors that did not get it installed.
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    here = tempfile.mkdtemp(prefix="by-value-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    script = f"TREES = {TREES!r}\n" + WORKER_SCRIPT
    done = subprocess.run([sys.executable, "-c", script, root], cwd=here, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    assert done.stdout.strip().endswith("same")
