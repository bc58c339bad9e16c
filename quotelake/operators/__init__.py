"""DataFrame -> DataFrame operators: paging, envelopes, flattening and snapshot analysis."""
