"""wardflow: Spark jobs for hospital operational data.

Reports, constraint-checked loading, set-based table changes, batch request
workflows and streaming feeds over six relational tables (departments, doctors,
patients, rooms, appointments, admissions), written as DataFrame jobs that
partition and shuffle on Spark.
"""

__version__ = "0.1.0"
