"""DataFrame-to-DataFrame operators.  None of them reads or writes storage; the
batch plans in ``shopstream.plans`` and the streaming jobs in
``shopstream.streaming`` wire them to sources and sinks."""
