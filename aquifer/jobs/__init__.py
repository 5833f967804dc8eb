"""Jobs that read from given locations and write tables and reports to others.

A job writes named tables inside its ``output`` folder. Run again, it replaces those tables and leaves
the rest of the folder alone.
"""
