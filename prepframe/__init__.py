"""prepframe: table preparation for analysis and modelling on Spark DataFrames.

Profiling, outlier fences and Local Outlier Factor, missing-value analysis and
k-nearest-neighbour imputation, encoders, scalers, binning, correlation
screening, text and date features and two-proportion tests. Every operator
takes and returns Spark DataFrames and runs its work on the executors; only
small fitted parameters (fences, level lists, scaling ranges) come back to the
Python process.
"""

__version__ = "0.1.0"
