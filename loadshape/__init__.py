"""loadshape: smart-meter load profiling, day-type mixtures, customer segments
and segment load forecasts as composable Spark DataFrame operators.

Layout:

- ``sources``   readers of the raw interval export, saved stage files and the
                model store, and the partitioned sinks the jobs write to;
- ``functions`` column expressions shared by the operators (text validation,
                the hour bucket, calendar fields, exact rounding);
- ``operators`` ``DataFrame -> DataFrame`` steps (profiles, signatures,
                mixture scoring and fitting, model selection, segments,
                forecasting);
- ``plans``     end-to-end jobs taking ``(spark, data_dir)``;
- ``streaming`` Structured Streaming maintenance of profiles, labels and
                segment curves as reading shards arrive.
"""

__version__ = "0.1.0"
