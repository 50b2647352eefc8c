-- Events with their date and time, and the stamp of the poll that brought them.
WITH named AS ({timed_events}) FROM ({file_keys})
