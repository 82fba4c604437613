-- For-hire rides with both base numbers trimmed of spaces and in ASCII upper case.
SELECT *,
       translate(trim(dispatching_base_num, ' '),
                 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS dispatcher,
       translate(trim(affiliated_base_number, ' '),
                 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS affiliate
FROM fhv_trips
