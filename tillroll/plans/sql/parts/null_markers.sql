-- The spellings of "no value" in exports.
SELECT unnest(['', 'Not Available', 'unknown', 'N/A', 'NA', 'null', 'none', '#N/A', '#N/A N/A', '#NA', '-1.#IND',
               '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'NULL', 'NaN', 'None', 'n/a', 'nan']) AS marker
