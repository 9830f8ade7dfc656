"""Run one job over a folder of tables and write or show its result.

    spark-submit --py-files tablelearn.zip tablelearn/__main__.py weather_files.play_tree_app /data/tables --out /shared/out/tree
    python -m tablelearn play_models.classifier_comparison /data/tables

JOB is `<module>.<function>` in `tablelearn.plans`. Without --out the first
rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import logging

from pyspark.sql import SparkSession


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tablelearn", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<function> in tablelearn.plans, e.g. weather_files.play_tree_app")
    parser.add_argument("folder", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--model-dir", help="save the fitted model here, for jobs that save one (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tablelearn.plans.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"tablelearn {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = job(spark, args.folder, **({"model_dir": args.model_dir} if args.model_dir else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
