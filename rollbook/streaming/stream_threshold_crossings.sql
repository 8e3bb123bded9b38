-- Once every row has arrived, the events are those of the batch job.
${threshold_crossings}
