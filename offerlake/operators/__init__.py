"""DataFrame -> DataFrame steps: normalize, validate, merge, filter, report, extract."""
