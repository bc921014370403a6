"""Compare budgeted and actual costs of building projects with Spark.

Data comes from three source systems: A (submitted budgets), W (job costs) and S (revised
budgets). "usf" is usable square feet and "cpi" is a cost category.
"""

__version__ = "0.1.0"
