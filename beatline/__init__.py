"""beatline: Spark jobs for labelled heartbeat signals and classifier experiments.

Modules:

* ``sources`` -- readers and stores (beat files, trial logs, run stores, model tensors);
* ``functions`` -- Column -> Column helpers (hash draws, argmax, padding, losses);
* ``operators`` -- DataFrame -> DataFrame building blocks (metrics, sampling,
  neighbours, oversampling, reshaping, scoring, fitting, trial analysis);
* ``plans`` -- end-to-end jobs over a data folder;
* ``streaming`` -- the same jobs kept current by Structured Streaming.
"""

__version__ = "0.1.0"
