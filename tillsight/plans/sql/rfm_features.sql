WITH completed AS ($completed)
$rfm
