-- An instant as Tokyo clock time.
make_timestamp(epoch_us($1)) + INTERVAL 9 HOUR
