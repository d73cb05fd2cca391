"""Runnable jobs. Each is a function that takes ``(spark, data_dir)`` and returns its result.

``data_dir`` contains the input tables defined in ``fleetframe.schemas``. Jobs that write output also
take an ``output_dir``, which defaults to a new directory under the cluster's shared checkpoint directory.
Any additional keyword arguments are job parameters.
"""
