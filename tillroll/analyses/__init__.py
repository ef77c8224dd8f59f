"""Business analyses of order lines with ``sale_price`` and ``profit`` columns.

Amounts are summed, compared and ranked as exact decimals and cast to doubles only in the result, so that
neither ties nor totals depend on how the rows were partitioned.
"""
