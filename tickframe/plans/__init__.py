"""End-to-end jobs that read input tables or files, return results and write outputs.

Every public function here whose first parameter is ``spark`` is a job and can be run from the command
line. Most take ``data_dir``, the directory of input tables. Jobs that write data take ``output``;
if it is omitted, they write to a scratch directory that is removed when the application ends.
"""
