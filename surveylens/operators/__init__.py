"""Column-agnostic DataFrame operators; each works with ``DataFrame.transform``.

* ``outliers``: mean +/- k standard deviation bounds, outlier tails, trimming.
* ``segments``: the commonest categories, rows at their group's maximum,
  rows above their group's mean.
* ``tabulation``: frequency rankings, modes, shares and percent labels,
  cross-tabulations, segment counts with zeros, value counts.
* ``profiling``: moments, typed column profiles, NULL counts, exact and
  approximate quantiles, equal-width histograms.
* ``quality``: duplicate rows, conflicting records, codebook checks, label
  variants and their repair.
"""
