"""Column expressions: date parsing, sale ages and text-to-number rules.

Each rule is written once as Spark SQL text, so the same definition serves DataFrame code
(through ``F.expr``) and saveable ``SQLTransformer`` stages.
"""
